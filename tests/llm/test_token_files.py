import os
import random
import string
import subprocess
import sys
import unicodedata
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cropledger.llm import simple8b
from cropledger.llm.queries import END_OF_DOCUMENT_ID, TOKENIZER_NAME, packed_tokens
from cropledger.llm.token_files import TokenFile, read_token_files, write_token_files
from cropledger.llm.tokenizing import TextEncoder, CachedWordEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import select_sorted

RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8)


def tokenizer_path(name: str = TOKENIZER_NAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts: list[str | None], name: str = TOKENIZER_NAME
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_OF_DOCUMENT_ID,
        ]
        for text in texts
    ]


@given(RUNS, st.integers(0, 5000), st.integers(0, 5000))
@settings(deadline=None)
def test_simple8b_round_trips_arbitrary_values_and_ranges(runs, start, stop):
    rng = random.Random(0)
    values = np.array(
        [rng.getrandbits(bits) for bits, count in runs for _ in range(count)], np.uint64
    )
    packed = simple8b.encode(values)
    start, stop = sorted(min(position, len(values)) for position in (start, stop))
    assert np.array_equal(simple8b.decode(packed, 0, len(values)), values)
    assert np.array_equal(simple8b.decode(packed, start, stop), values[start:stop])


def test_simple8b_packs_greedily_and_escapes_oversized_values():
    values = np.array(
        [0] * 120 + [1] * 60 + [2**15 - 1] * 4 + [2**15] * 3 + [2**60, 2**60 - 1],
        np.uint64,
    )
    packed = simple8b.encode(values)
    assert (packed.words >> 60).tolist() == [15, 14, 4, 3, simple8b.ESCAPE_SELECTOR, 1]
    assert (packed.escapes.tolist(), packed.block_offsets.tolist()) == ([2**60], [0, 6])


def test_simple8b_blocks_decode_independently():
    values = np.random.default_rng(0).integers(0, 50_000, 1_200_000, np.uint32)
    packed = simple8b.encode(values)
    packed.words[: packed.block_offsets[1100]] = packed.words[
        packed.block_offsets[1101] :
    ] = 0
    start = 1100 * simple8b.BLOCK_VALUES
    assert np.array_equal(
        simple8b.decode(packed, start + 5, start + 900), values[start + 5 : start + 900]
    )


def test_word_encoder_matches_text_encoder_with_small_cache():
    rng = random.Random(0)
    tokenizer_json = Path(tokenizer_path()).read_text(encoding="utf-8")
    fragments = [
        *" \t\n\x0b\x0c\r \x85́\x1c.,!'|<>1",
        "'s",
        "'LL",
        "e",
        "Σ",
        "İ",
        "🌾",
        "\u0338",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "Capital", *random_words(0, 9)]
    word_encoder = CachedWordEncoder(tokenizer_json, slot_bits=4, pool_ids=2000)
    text_encoder = TextEncoder(tokenizer_json)
    for _ in range(20):
        texts = pa.array(
            [None, *("".join(rng.choices(fragments, k=count)) for count in range(40))]
        )
        assert all(
            map(np.array_equal, word_encoder.encode(texts), text_encoder.encode(texts))
        )


@cache
def encoders() -> tuple[CachedWordEncoder, TextEncoder]:
    tokenizer_json = Path(tokenizer_path()).read_text(encoding="utf-8")
    return CachedWordEncoder(tokenizer_json), TextEncoder(tokenizer_json)


def test_word_encoder_matches_text_encoder_on_uppercase_with_combining_marks():
    marks = [mark for mark in map(chr, range(0x20000)) if unicodedata.combining(mark)]
    texts = pa.array(
        [
            " ".join(f"{capital}{mark}a" for mark in marks)
            for capital in string.ascii_uppercase
        ]
    )
    assert all(map(np.array_equal, *(encoder.encode(texts) for encoder in encoders())))


@given(
    st.lists(
        st.lists(
            st.characters(codec="utf-8")
            | st.sampled_from("JTWas'<=. \u030c\u0308\u0338")
        ),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_word_encoder_matches_text_encoder_on_arbitrary_text(characters):
    texts = pa.array(map("".join, characters))
    assert all(map(np.array_equal, *(encoder.encode(texts) for encoder in encoders())))


def test_queries_module_imports_without_tokenizers_package():
    program = (
        "import sys; sys.modules['tokenizers'] = None; import cropledger.llm.queries"
    )
    subprocess.run(
        [sys.executable, "-c", program], cwd=Path(__file__).parents[2], check=True
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_NAME, True), ("byte_bpe_50k.json", False)]
)
def test_token_files_are_ordered_by_doc_id(spark, out_dir, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(1, 50) * 1400),
        "after",
        "same",
        "same",
        "tie",
    ]
    doc_ids = [*range(-4, len(texts) - 7), 2**62, 2**62, 2**62]
    docs = with_conflicting_columns(
        make_documents(spark, ["unnamed", *texts[::-1]], [None, *doc_ids[::-1]]),
        "path",
        "start",
        "task",
    )
    write_token_files(
        docs,
        out_dir,
        tokenizer_path(name),
        END_OF_DOCUMENT_ID,
        by_word,
        ids_per_file=100,
    )
    expected = reference_token_ids(texts, name)
    start_offsets = accumulate(map(len, expected[:-1]), initial=0)
    assert select_sorted(
        read_token_files(spark, out_dir), "start", "doc_id", "ids"
    ) == list(zip(start_offsets, doc_ids, expected, strict=True))

    first_file, *other_files = sorted(Path(out_dir, "data").iterdir())
    assert other_files
    with pytest.raises(ValueError):
        TokenFile.from_bytes(first_file.read_bytes()[:-8])
    with pytest.raises(FileExistsError):
        write_token_files(docs, out_dir, tokenizer_path(name), END_OF_DOCUMENT_ID)


def test_by_word_mode_rejects_whitespace_preserving_tokenizer(spark, out_dir):
    with pytest.raises(ValueError):
        write_token_files(
            make_documents(spark, []),
            out_dir,
            tokenizer_path("byte_bpe_50k.json"),
            0,
            by_word=True,
        )
    write_token_files(make_documents(spark, []), out_dir, tokenizer_path(), 0)
    assert read_token_files(spark, out_dir).isEmpty()


def test_sample_tokens_round_trip(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    expected = reference_token_ids(docs["text"].to_pylist())
    start_offsets = accumulate(map(len, expected[:-1]), initial=0)
    assert select_sorted(
        packed_tokens(spark, sample_dir), "doc_id", "start", "n_tokens", "ids_crc32"
    ) == [
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc_id, start, token_ids in zip(
            docs["doc_id"].to_pylist(), start_offsets, expected, strict=True
        )
    ]


def test_simple8b_incremental_encoding_matches_one_shot_encoding():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 2**64, 1_200_000, np.uint64) >> rng.integers(
        0, 64, 1_200_000, np.uint64
    )
    encoder = simple8b.Simple8bEncoder()
    for chunk in np.split(values, [0, 1, 1000, 600_000, 600_000]):
        encoder.add(chunk)
    packed = encoder.finish()
    assert all(map(np.array_equal, packed, simple8b.encode(values)))
    assert np.array_equal(simple8b.decode(packed, 0, encoder.count), values)
