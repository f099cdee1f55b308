"""Registry of all jobs by name, used by the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cropledger.plans.compare import annual, verification
from cropledger.plans.crawl import chain
from cropledger.plans.download import archive, extracts, harvest, links, requests
from cropledger.plans.forecast import yields
from cropledger.plans.panel import checks, estimates, exports, history
from cropledger.plans.parse import audits, build, folders, measures, supply
from cropledger.streaming import fetches, ingest, reports

_JOB_FUNCTIONS = (
    harvest.harvest_reports,
    harvest.harvest_refresh,
    harvest.harvest_status_tally,
    harvest.fetch_backlog,
    requests.request_validation,
    requests.harvest_tasks,
    links.web_page_links,
    links.release_links,
    links.link_month_check,
    links.text_link_choice,
    links.workbook_link_choice,
    links.source_choice,
    extracts.crop_sections,
    extracts.title_cell_matches,
    extracts.matching_sheets,
    extracts.workbook_decode,
    extracts.workbook_crop_extract,
    archive.report_versions,
    archive.report_alias_groups,
    archive.approx_distinct_reports,
    archive.approx_frequent_cells,
    build.build_monthly_panel,
    folders.saved_file_index,
    folders.first_last_files,
    folders.missing_text_months,
    folders.spot_check_sample,
    folders.section_folder_scan,
    measures.measure_lines,
    measures.text_measure_values,
    measures.compact_sheets,
    measures.sheet_measure_values,
    measures.manual_measure_values,
    measures.parsed_rows,
    measures.parse_rejects,
    measures.parse_counts,
    measures.lost_workbook_rows,
    measures.text_workbook_agreement,
    audits.reused_sections,
    audits.section_header_check,
    audits.section_table_rows,
    supply.supply_use_balance,
    audits.label_history,
    audits.sheet_layout_runs,
    audits.corn_row_recognition,
    audits.label_rule_induction,
    checks.calendar_panel,
    checks.duplicate_months,
    checks.gap_assertion,
    checks.unexpected_gap_runs,
    checks.known_missing_rows,
    checks.workbook_window_rows,
    checks.recover_missing_months,
    checks.implausible_values,
    checks.last_month_consistency,
    history.panel_upsert,
    history.panel_version_history,
    history.estimates_at_publication,
    exports.panel_csv_round_trip,
    exports.panel_workbook_export,
    estimates.season_estimates,
    estimates.final_value_revisions,
    estimates.projection_reliability,
    estimates.largest_revisions,
    estimates.approx_revision_quantiles,
    annual.annual_final,
    annual.crop_season_totals,
    annual.area_chart_data,
    annual.yield_chart_data,
    annual.abandonment_chart_data,
    verification.reconcile_published,
    verification.reconcile_scorecard,
    verification.production_check,
    verification.published_self_check,
    chain.crawl_to_panel,
    chain.crawl_to_reconciliation,
    yields.yield_trend_backtest,
    yields.robust_yield_trend,
    yields.yield_gap_imputation,
    yields.final_yield_model,
    yields.high_abandonment_model,
    yields.series_clusters,
    reports.stream_crop_sections,
    ingest.stream_ingest_progress,
    reports.stream_text_values,
    reports.stream_panel_upsert,
    reports.stream_annual_final,
    fetches.stream_new_links,
    fetches.stream_link_downloads,
    fetches.stream_fetch_health,
    fetches.stream_harvest_sessions,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job for job in _JOB_FUNCTIONS
}
