"""Write a corpus as compressed token ids for training, and read back all or selected documents.

    FOLDER/tokens/*.zst    files in the `seekable` format, written by the executors
    FOLDER/manifest/       a Parquet table with one row per file

Each task attempt writes to unique file names, and only the attempt that Spark commits is recorded in the manifest,
which is written last. Readers use the manifest, so they never see orphaned files from a lost executor.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from ledgerhouse.llm.columns import prepare_session, text_or_empty
from ledgerhouse.llm.running_totals import range_partition_and_sort, with_running_total
from ledgerhouse.llm.seekable import TokenFileReader, TokenFileWriter
from ledgerhouse.llm.tokenizer_files import read_definition, get_safe_split_punctuation
from ledgerhouse.llm.words import (
    RaggedArray,
    TextPieces,
    iter_chunks,
    compute_with_cache,
    to_strings,
)
from ledgerhouse.session import written_out
from ledgerhouse.sources.files import Location

_FILE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(
            ["first_doc_id", "last_doc_id", "n_documents", "n_tokens"], pa.int64()
        ),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_TOKENS_PER_BATCH = 2**20


@dataclass(frozen=True)
class Encoder:
    """Wraps a tokenizer from the `tokenizers` library. Does not add special tokens, truncate or pad.

    With `by_word`, each distinct word is encoded only once, which is several times faster. The result is exact for
    tokenizers that start a new pre-token at each run of whitespace and at punctuation after a letter or digit.
    """

    definition: str
    by_word: bool = False

    @classmethod
    def from_file(cls, tokenizer: str, by_word: bool = False) -> Encoder:
        """Load an encoder from a path, or from a file name in TOKENIZER_DIR."""
        return cls(read_definition(tokenizer), by_word)

    @property
    def greatest_id(self) -> int:
        """The maximum token id in the vocabulary."""
        return max(_load_tokenizer(self.definition).get_vocab().values())

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        if not self.by_word:
            return self(to_strings(texts))
        added_tokens = (
            _load_tokenizer(self.definition).get_added_tokens_decoder().values()
        )
        pieces = TextPieces.of(
            texts, get_safe_split_punctuation(token.content for token in added_tokens)
        )
        return pieces.joined(compute_with_cache(pieces, self))

    def __call__(self, texts: list[str]) -> RaggedArray:
        encodings = _load_tokenizer(self.definition).encode_batch_fast(
            texts, add_special_tokens=False
        )
        return RaggedArray.of([encoding.ids for encoding in encodings], np.uint32)


@lru_cache(maxsize=2)
def _load_tokenizer(definition: str) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int,
    frame_bytes: int = 2**17,
    file_bytes: int = 2**29,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the token ids in ascending integer `doc_id` order.

    `frame_bytes` is how much a reader decompresses to get one document; files roll over after `file_bytes`.
    Both are uncompressed sizes. `folder` must be accessible to PyArrow and must not contain a completed corpus.

    A null or empty text encodes to just `end_id`. Null ids sort first. Rows with duplicate ids are all written,
    ordered by a hash of their text. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    target = Location(spark, folder)
    if "manifest" in target.children():
        raise FileExistsError(str(target / "manifest"))
    id_bytes = 2 if max(encoder.greatest_id, end_id) < 2**16 else 4
    task = _WriteTask(
        str(target / "tokens"), encoder, end_id, id_bytes, frame_bytes, file_bytes
    )
    texts_df = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sorted_df = range_partition_and_sort(
        texts_df.withColumn("text_hash", xxhash64("text")), ["doc_id", "text_hash"]
    )
    files_df = written_out(
        sorted_df.mapInArrow(task.run, from_arrow_schema(_FILE_SCHEMA))
    )
    manifest_df = with_running_total(files_df, ["file"], "n_tokens", "place").select(
        *_FILE_SCHEMA.names, "place.start"
    )
    manifest_df.write.parquet(str(target / "manifest"))


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `ids` for the given documents, or all if `doc_ids` is None.

    `start` is the document's token offset in the corpus. `ids` holds little-endian unsigned 32-bit integers.
    Only files and frames containing a requested document are read. Unknown ids are ignored; corrupt data raises
    an error.
    """
    prepare_session(spark)
    source = Location(spark, folder)
    manifest_df = spark.read.parquet(str(source / "manifest"))
    requested_ids = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)
    read_partition = partial(_read_files, str(source / "tokens"), requested_ids)
    return manifest_df.repartitionByRange(
        max(1, manifest_df.count()), "file"
    ).mapInArrow(read_partition, from_arrow_schema(_DOCUMENT_SCHEMA))


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))


@dataclass(frozen=True)
class _WriteTask:
    folder: str
    encoder: Encoder
    end_id: int
    id_bytes: int
    frame_bytes: int
    file_bytes: int

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write one partition to files whose names sort in document order, and yield a manifest row per file."""
        fs, path = _resolve_file_system(self.folder)
        fs.create_dir(path)
        chunks = self._encoded(batches)
        for file_idx, first_chunk in enumerate(chunks):
            name = f"{TaskContext.get().partitionId():08d}-{file_idx:06d}-{uuid.uuid4().hex}.zst"
            with fs.open_output_stream(f"{path}/{name}", compression=None) as stream:
                writer = TokenFileWriter(stream, self.id_bytes, self.frame_bytes)
                for doc_ids, tokens in chain([first_chunk], chunks):
                    writer.append(doc_ids, tokens)
                    if writer.n_tokens * self.id_bytes >= self.file_bytes:
                        break
                index = writer.finish()
            ids = index["doc_id"][index["has_id"]]
            values = [
                name,
                *(ids[[0, -1]].tolist() if len(ids) else [None, None]),
                len(index),
                writer.n_tokens,
            ]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(_FILE_SCHEMA.names, values))], _FILE_SCHEMA
            )

    def _encoded(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, RaggedArray]]:
        for batch in batches:
            offset = 0
            for texts in iter_chunks(batch["text"]):
                ids = self.encoder.encode(texts)
                ids_with_eos = np.insert(ids.values, ids.offsets[1:], self.end_id)
                yield batch["doc_id"].slice(offset, len(texts)), RaggedArray(
                    ids_with_eos, ids.offsets + np.arange(len(texts) + 1)
                )
                offset += len(texts)


def _read_files(
    folder: str, wanted: np.ndarray | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_file_system(folder)
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        first_id = file["first_doc_id"]
        last_id = file["last_doc_id"]
        if wanted is not None and (
            first_id is None or not ((wanted >= first_id) & (wanted <= last_id)).any()
        ):
            continue
        with fs.open_input_file(f"{path}/{file['file']}") as stream:
            documents = TokenFileReader(stream).read(wanted)
            for _, group in groupby(
                documents, lambda document: document[1] // _TOKENS_PER_BATCH
            ):
                rows = [
                    (
                        doc_id,
                        file["start"] + start,
                        len(ids),
                        ids.astype("<u4").tobytes(),
                    )
                    for doc_id, start, ids in group
                ]
                yield pa.record_batch(list(zip(*rows)), schema=_DOCUMENT_SCHEMA)
