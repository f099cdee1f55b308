-- The report links of every served page. It follows nesting by counting tags, so it holds for pages
-- that close their elements in order, use only common entities and climb one folder at most.
WITH served AS (
    SELECT DISTINCT fetch_id, series_id, report_month, fetched_at, url,
           regexp_extract_all(
               regexp_replace(html, '<!--.*?(-->|$)|<script.*?(</script>|$)', '', 'gis'),
               '<(?:[^>"'']|"[^"]*"|''[^'']*'')*>[^<]*') AS tags
    FROM listing_pages
    WHERE http_status = 200 AND html IS NOT NULL
), tags AS (
    SELECT fetch_id, unnest(tags) AS tag, generate_subscripts(tags, 1) AS tag_no FROM served
), nested AS (
    SELECT *, regexp_matches(tag, '(?i)^<h2[\s>]') AS is_h2,
           sum(CASE WHEN tag LIKE '</%' THEN -1
                    WHEN regexp_matches(tag, '(?i)^<(!|(br|hr|img|input|link|meta)\b)') THEN 0
                    ELSE 1 END) OVER page AS depth,
           string_agg(tag, '') OVER (page ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING) AS ahead
    FROM tags
    WINDOW page AS (PARTITION BY fetch_id ORDER BY tag_no)
), headings AS (
    SELECT fetch_id, min(tag_no) AS heading_no, arg_min(depth, tag_no) AS heading_depth
    FROM nested
    WHERE is_h2
      AND regexp_matches(ahead, '(?i)^(<[^>]*>|&nbsp;|[\s\pZ])*releases(</[^h][^>]*>|&nbsp;|[\s\pZ])*(</h2|$)')
    GROUP BY fetch_id
), scoped AS (
    SELECT fetch_id, tag_no, tag
    FROM nested LEFT JOIN headings USING (fetch_id)
    WHERE tag_no > coalesce(heading_no, 0)
    QUALIFY heading_no IS NULL OR NOT bool_or(depth < heading_depth - 1 OR is_h2 AND depth = heading_depth)
        OVER (PARTITION BY fetch_id ORDER BY tag_no)
), anchors AS (
    SELECT served.* EXCLUDE (tags), tag_no,
           replace(trim(regexp_extract(tag, '(?i)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1), '"'''),
                   '&amp;', '&') AS href,
           regexp_extract(lower(href), '\.(txt|xls)$', 1) AS kind,
           CASE WHEN regexp_matches(href, '^[A-Za-z]+:') THEN ''
                WHEN href LIKE '//%' THEN regexp_extract(url, '^[^:]+:')
                WHEN href LIKE '/%' THEN regexp_extract(url, '^[^:]+://[^/?#]*')
                ELSE regexp_extract(url, '^[^?#]*/')
           END || href AS joined
    FROM scoped JOIN served USING (fetch_id)
    WHERE regexp_matches(tag, '(?i)^<a\s')
)
SELECT fetch_id, series_id, report_month, fetched_at, kind,
       (row_number() OVER (PARTITION BY fetch_id, kind ORDER BY tag_no))::INTEGER AS link_no,
       href, regexp_replace(replace(joined, '/./', '/'), '/[^/]+/\.\./', '/') AS link_url
FROM anchors
WHERE kind <> ''
