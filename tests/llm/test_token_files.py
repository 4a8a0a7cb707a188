"""Tests for the seekable token file format and corpus round trips."""

import io
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from tokenizers import Tokenizer

from ledgerhouse.llm.seekable import (
    CorruptTokenFileError,
    TokenFileReader,
    TokenFileWriter,
)
from ledgerhouse.llm.token_files import Encoder, read_token_files, write_token_files
from ledgerhouse.llm.tokenizer_files import BYTE_LEVEL_TOKENIZER, WORD_LEVEL_TOKENIZER
from ledgerhouse.llm.words import RaggedArray
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    edge_case_texts,
    make_documents,
    make_edge_case_documents,
    random_words,
    strings,
    property_test_settings,
)

TOKENS = [
    np.random.default_rng(doc_id).integers(0, 2**16, 1 + doc_id * 7 % 300).tolist()
    for doc_id in range(200)
]


class CountingStream(io.BytesIO):
    bytes_read = 0

    def read(self, size):
        self.bytes_read += size
        return super().read(size)


def make_token_file(id_bytes: int = 2) -> bytes:
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, id_bytes, frame_bytes=1024)
    for start in (0, 100):
        writer.append(
            pa.array(range(start, start + 100)),
            RaggedArray.of(TOKENS[start : start + 100], np.uint32),
        )
    writer.finish()
    return stream.getvalue()


@pytest.fixture(scope="module", params=[WORD_LEVEL_TOKENIZER, BYTE_LEVEL_TOKENIZER])
def encoder_and_library(request) -> tuple[Encoder, Tokenizer]:
    encoder = Encoder.from_file(request.param, by_word=True)
    return encoder, Tokenizer.from_str(encoder.definition)


@property_test_settings
@given(edge_case_texts)
def test_per_word_encoding_matches_full_text_encoding(encoder_and_library, texts):
    encoder, tokenizer = encoder_and_library
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(strings(texts)).to_arrow().to_pylist() == expected


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_token_file_round_trips_and_is_valid_zstandard(id_bytes):
    content = make_token_file(id_bytes)
    assert [
        (key, ids.tolist())
        for key, _, ids in TokenFileReader(io.BytesIO(content)).read()
    ] == [*enumerate(TOKENS)]
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, f"<u{id_bytes}").tolist() == sum(TOKENS, [])


def test_single_document_lookup_reads_one_frame():
    stream = CountingStream(make_token_file())
    reader = TokenFileReader(stream)
    stream.bytes_read = 0
    [(doc_id, start, ids)] = reader.read([150, 999])
    assert (doc_id, start, ids.tolist()) == (
        150,
        sum(map(len, TOKENS[:150])),
        TOKENS[150],
    )
    assert stream.bytes_read < 1100


def test_corruption_is_detected_and_other_frames_remain_readable():
    content = bytearray(make_token_file())
    content[100] ^= 1
    reader = TokenFileReader(io.BytesIO(content))
    with pytest.raises(CorruptTokenFileError, match="frame 0"):
        list(reader.read([0]))
    assert next(reader.read([199]))[2].tolist() == TOKENS[199]

    content[-2000] ^= 1
    for corrupted in (content, make_token_file()[:-1], make_token_file()[1:], b""):
        with pytest.raises(CorruptTokenFileError):
            TokenFileReader(io.BytesIO(corrupted))


def test_edge_case_rows_round_trip_in_doc_id_order(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 2,
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})
    extra_rows = [
        (doc_id, " ".join(random_words(random.Random(doc_id), 30)))
        for doc_id in range(160, 100, -1)
    ]
    output_dir = tmp_path / "a corpus"
    encoder = Encoder.from_file(WORD_LEVEL_TOKENIZER)
    write_token_files(
        make_edge_case_documents(spark, extra_rows),
        str(output_dir),
        encoder,
        end_id=70_000,
        file_bytes=1000,
    )
    assert len(list(output_dir.glob("tokens/*.zst"))) > 2
    # Simulate an orphan file left by a task whose executor was lost.
    (output_dir / "tokens" / "00000000-000000-lost.zst").write_bytes(make_token_file())

    rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    tokenizer = Tokenizer.from_str(encoder.definition)
    expected = [
        (key, [*tokenizer.encode(text or "").ids, 70_000])
        for key, text in EDGE_CASE_ROWS + extra_rows
    ]
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(key for key, _ in expected if key is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]

    filtered_rows = read_token_files(spark, str(output_dir), [5, 130, 999]).collect()
    assert sorted(filtered_rows) == [row for row in rows if row.doc_id in (5, 130)]
    with pytest.raises(FileExistsError):
        write_token_files(make_documents(spark, []), str(output_dir), encoder, end_id=1)


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        make_documents(spark, []),
        str(tmp_path),
        Encoder.from_file(WORD_LEVEL_TOKENIZER),
        end_id=1,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
