"""Tokenised documents in length-delimited binary record files.

A dataset is a folder of shards.  In a shard each document is one record:

    length of the payload             8 bytes, little-endian
    masked checksum of those 8 bytes  4 bytes
    payload                           the ids, 2 or 4 bytes each, zstd-compressed
    masked checksum of the payload    4 bytes

Checksums are CRC-32, rotated and shifted by a constant so that a checksum
stored inside checksummed data does no harm.  Beside each shard lies an index
with one fixed-width entry a record, so that a reader can visit records in any
order.  A manifest (Parquet) lists the shards that belong to the dataset: a
task that is run again writes new files, and only those of the attempt that
ended well are listed.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levelscope.llm.bpe import RememberedWords, WordSplitter, vocabulary_path
from levelscope.llm.tables import read_text_table
from levelscope.session import fresh_work_dir

#: Added to a rotated checksum.
MASK_DELTA = 0xA282EAD8
INDEX_ENTRY = np.dtype([("offset", "<u8"), ("doc_id", "<i8"), ("has_id", "u1"),
                        ("first_token", "<u8"), ("n_tokens", "<u8")])
END_ID = 1
#: Words whose ids a Python worker remembers, about 200 MB.
KNOWN_WORDS = 1_200_000


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record: lengths, checksums and payload."""
    length = len(payload).to_bytes(8, "little")
    return b"".join((length, masked_checksum(length).to_bytes(4, "little"),
                     payload, masked_checksum(payload).to_bytes(4, "little")))


def unframe(file, offset: int) -> bytes:
    """The payload of the record at ``offset``; ValueError if it is damaged."""
    file.seek(offset)
    head = file.read(12)
    if len(head) < 12 or masked_checksum(head[:8]) != int.from_bytes(head[8:], "little"):
        raise ValueError(f"damaged record length at byte {offset}")
    length = int.from_bytes(head[:8], "little")
    body = file.read(length + 4)
    if len(body) < length + 4 or masked_checksum(body[:-4]) != int.from_bytes(body[-4:], "little"):
        raise ValueError(f"damaged record at byte {offset}")
    return body[:-4]


class LibraryEncoder:
    """The tokenizers library's ids, asked for once per distinct word.

    A text's new words go to the library together.  Words of letters alone end
    with a word-end token each, so their ids can be told apart again.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        vocabulary = tokenizer.get_vocab()
        self.id_type = "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        tokenizer.encode_special_tokens = True  # the splitter has taken them out
        self.splitter = WordSplitter(special)

        def encode(text: str) -> np.ndarray:
            return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.id_type)
        self.encode_plain = encode
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        suffix = tokenizer.model.end_of_word_suffix or ""
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.words = RememberedWords(lambda word: encode(word).tobytes(), KNOWN_WORDS)

    def learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``, each of letters alone."""
        ids = self.encode_plain(" ".join(words))
        ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * ids.itemsize).tolist()
        if len(ends) == len(words):  # otherwise each is looked up on its own
            data = ids.tobytes()
            self.words.update(zip(words, [data[a:b] for a, b in zip([0, *ends], ends)]))

    def encode(self, text: str | None) -> bytes:
        out = []
        for special, plain in self.splitter.parts(text or ""):
            if special is not None:
                out.append(np.array([special], self.id_type).tobytes())
                continue
            words = self.splitter.words(plain)
            new = [w for w in set(words) if w not in self.words and w.isalpha()]
            if len(new) > 1:
                self.learn(new)
            out += map(self.words.__getitem__, words)
        return b"".join(out)


_ENCODERS: dict[str, LibraryEncoder] = {}


def _encoder(path: str) -> LibraryEncoder:
    if path not in _ENCODERS:
        _ENCODERS[path] = LibraryEncoder(path)
    return _ENCODERS[path]


def open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and path of a folder that all executors reach."""
    if "://" in uri or uri.startswith("file:"):
        return pyarrow.fs.FileSystem.from_uri(uri)
    return pyarrow.fs.LocalFileSystem(), uri


def write_token_records(docs: DataFrame, folder: str, path: str | None = None,
                        end_id: int = END_ID) -> DataFrame:
    """Write ``docs`` (doc_id, text) to ``folder`` in ascending doc_id order and
    return the manifest, read back from the folder.

    ``end_id`` closes each document.  Null texts count as empty; rows with a
    null id come first; rows of one id are ordered by a hash of their text, so
    that any number of them can be dealt to several shards.  An empty table
    gives a dataset without shards.
    """
    path = vocabulary_path(path)
    manifest_type = ("shard string, has_first_id boolean, first_id long, first_hash long, "
                     "n_docs long, n_tokens long")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, compress = _encoder(path), zstandard.ZstdCompressor(level=1).compress
        id_bytes = np.dtype(encoder.id_type).itemsize
        end = np.array([end_id], encoder.id_type).tobytes()
        task = TaskContext.get()
        name = f"shard-{task.partitionId():06d}-{task.taskAttemptId()}"
        system, root = open_folder(folder)
        out, index, first, offset, tokens, count = None, [], None, 0, 0, 0
        for batch in batches:
            rows = batch.to_pydict()
            for doc_id, text_hash, text in zip(rows["doc_id"], rows["text_hash"], rows["text"]):
                if out is None:
                    system.create_dir(root, recursive=True)
                    out = system.open_output_stream(f"{root}/{name}.records")
                    first = (doc_id is not None, doc_id, text_hash)
                ids = encoder.encode(text) + end
                record = frame(id_bytes.to_bytes(1, "little") + compress(ids))
                out.write(record)
                n = len(ids) // id_bytes
                index.append((offset, doc_id or 0, doc_id is not None, tokens, n))
                offset, tokens, count = offset + len(record), tokens + n, count + 1
        if out is not None:
            out.close()
            with system.open_output_stream(f"{root}/{name}.index") as f:
                f.write(np.array(index, INDEX_ENTRY).tobytes())
            yield pa.RecordBatch.from_pydict(
                {"shard": [name], "has_first_id": [first[0]], "first_id": pa.array([first[1]], pa.int64()),
                 "first_hash": [first[2]], "n_docs": [count], "n_tokens": [tokens]})

    ordered = (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
               .repartitionByRange("doc_id", "text_hash")
               .sortWithinPartitions("doc_id", "text_hash"))
    ordered.mapInArrow(write_shard, manifest_type).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(manifest_type).parquet(f"{folder}/manifest")


def read_token_records(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per document, read through the index of each shard in
    ``manifest``: doc_id, ``start`` (ids of all documents before it) and
    ``ids`` as little-endian unsigned 32-bit integers."""
    return _visit(manifest, folder, "ids binary", pa.binary(), bytes)


def token_record_digests(manifest: DataFrame, folder: str) -> DataFrame:
    """As ``read_token_records``, with n_tokens and a CRC-32 in place of the ids."""
    return _visit(manifest, folder, "ids_crc32 long", pa.int64(), zlib.crc32)


def _visit(manifest: DataFrame, folder: str, column: str, column_type: pa.DataType,
           of_ids) -> DataFrame:
    # One small row a shard: only these are put in order in one place.
    before = Window.orderBy("has_first_id", "first_id", "first_hash").rowsBetween(
        Window.unboundedPreceding, -1)
    shards = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    name = column.split()[0]

    def read_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        system, root = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(f"{root}/{row['shard']}.index") as f:
                    index = np.frombuffer(f.read(), INDEX_ENTRY)
                with system.open_input_file(f"{root}/{row['shard']}.records") as f:
                    for some in np.array_split(index, len(index) // 1000 + 1):
                        values = []
                        for entry in some:
                            payload = unframe(f, int(entry["offset"]))
                            ids = np.frombuffer(decompress(payload[1:]), f"<u{payload[0]}")
                            values.append(of_ids(ids.astype("<u4").tobytes()))
                        yield pa.RecordBatch.from_pydict(
                            {"doc_id": pa.array(some["doc_id"], pa.int64(),
                                                mask=some["has_id"] == 0),
                             "start": pa.array(some["first_token"].astype("i8") + row["start"]),
                             "n_tokens": pa.array(some["n_tokens"].astype("i8")),
                             name: pa.array(values, column_type)})

    return shards.select("shard", "start").repartition(max(1, manifest.count())).mapInArrow(
        read_shard, f"doc_id long, start long, n_tokens long, {column}")


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenise all documents into record files below the shared work folder
    and list from the files where each document's ids begin in the whole
    sequence, how many there are, and their checksum."""
    folder = fresh_work_dir(spark, "token-records")
    manifest = write_token_records(read_text_table(spark, tables_dir, "documents"), folder)
    return token_record_digests(manifest, folder)
