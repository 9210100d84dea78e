"""Storage of token ids as compressed binary files with a chunk index.

The ids of all documents, in ascending ``doc_id`` order, are split into fixed-size chunks. Each chunk is
transposed into byte planes or bit planes, and each plane is compressed separately with Zstandard.
High-order planes are nearly constant and compress very well. The output folder contains:

- ``shards/*.bin``: concatenated chunks. A chunk's header holds its number of ids and the compressed size of
  each plane, as little-endian unsigned 32-bit integers. The planes follow, least significant first.
- ``index/``: one Parquet row per chunk with its ``shard``, ``file`` and ``byte_offset``, its token offset
  within the shard (``first_id``), its ``n_ids``, and the ``documents`` that start in it.
- ``manifest.json``, written last: the layout and the global token offset of each shard.

Each task attempt writes its own file, and the index references only the attempt that Spark commits.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.pandas.types import from_arrow_schema

from priceloom.llm.support.cluster import ship_library, get_shuffle_partitions
from priceloom.llm.support.documents import texts
from priceloom.llm.support.ragged import iter_blocks, lengths_to_bounds, pack_sequences
from priceloom.llm.support.ranges import Ranges
from priceloom.llm.support.subwords import Encoder
from priceloom.storage.folders import Folder

_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "first_id": pa.int64(), "n_ids": pa.int64()}
)
_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "file": pa.string(),
        "byte_offset": pa.int64(),
        "first_id": pa.int64(),
        "n_ids": pa.int64(),
        "documents": pa.list_(_DOCUMENT_TYPE),
    }
)


@dataclass(frozen=True)
class Layout:
    """Chunk format settings: ids per chunk, plane width (8 or 1 bits) and compression level."""

    chunk_ids: int = 1 << 16
    plane_bits: int = 8
    level: int = 3

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.chunk_ids < 1:
            raise ValueError(
                "planes are 1 or 8 bits wide, and a chunk holds at least one id"
            )

    def encode(self, ids: np.ndarray) -> bytes:
        """Serialize ``ids`` as one compressed chunk."""
        planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"),
                axis=1,
                bitorder="little",
            )
        compressor = zstandard.ZstdCompressor(self.level, write_checksum=True)
        frames = [compressor.compress(np.ascontiguousarray(plane)) for plane in planes]
        return b"".join(
            [np.array([len(ids), *map(len, frames)], "<u4").tobytes(), *frames]
        )

    def decode(self, stream: pa.NativeFile) -> np.ndarray:
        """Read the ids of the chunk at the current position of ``stream``. A corrupt plane raises an error."""
        n_ids, *frame_sizes = np.frombuffer(
            stream.read(4 + 4 * 32 // self.plane_bits), "<u4"
        ).tolist()
        planes = [
            np.frombuffer(zstandard.decompress(stream.read(size)), np.uint8)
            for size in frame_sizes
        ]
        if self.plane_bits == 1:
            bits = np.unpackbits(
                np.stack(planes), axis=1, count=n_ids, bitorder="little"
            )
            planes = list(np.packbits(bits, axis=0, bitorder="little"))
        return np.ascontiguousarray(np.stack(planes, axis=1)).view("<u4").ravel()


class TokenFiles:
    """A fully written folder of token files, on a file system accessible to both Spark and Arrow."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        manifest = json.loads((self._folder / "manifest.json").read_text())
        self.layout = Layout(**manifest["layout"])
        self._shard_starts: list[int] = manifest["shard_starts"]

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        encoder: Encoder,
        layout: Layout = Layout(),
    ) -> "TokenFiles":
        """Tokenize ``documents`` and write them to the new folder ``path``.

        An empty text encodes to just the end id. Rows with a duplicate ``doc_id`` are all written, ordered by text.
        """
        spark = documents.sparkSession
        folder = Folder(spark, path)
        if folder.names():
            raise FileExistsError(f"{path} is not empty")
        texts_df = texts(documents)
        ranges = Ranges.of(texts_df, "doc_id")
        # Texts are smaller than their token ids, so shuffle and sort before encoding.
        sharded_df = texts_df.withColumn(
            "shard", ranges.number(col("doc_id"))
        ).repartitionById(ranges.count, "shard")
        sorted_df = sharded_df.sortWithinPartitions("doc_id", "text")
        write_shard = partial(
            _write_shard, folder.uri(), layout, encoder.broadcast(spark)
        )
        sorted_df.mapInArrow(
            write_shard, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet((folder / "index").path)

        shard_sizes = dict(_index(folder).groupBy("shard").sum("n_ids").collect())
        starts = lengths_to_bounds(
            np.array([shard_sizes.get(shard, 0) for shard in range(ranges.count)])
        ).tolist()
        (folder / "manifest.json").write_text(
            json.dumps({"layout": asdict(layout), "shard_starts": starts})
        )
        return cls(spark, path)

    @property
    def n_ids(self) -> int:
        return self._shard_starts[-1]

    def documents(self, start: int = 0, stop: int | None = None) -> DataFrame:
        """Return the documents starting at token offsets in ``[start, stop)`` (default: all), reading only their chunks.

        Columns are ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``, which holds
        little-endian unsigned 32-bit integers.
        """
        ship_library(self._spark)
        offset_range = range(start, self.n_ids if stop is None else stop)
        shard_start = from_json(lit(json.dumps(self._shard_starts)), "array<bigint>")[
            col("shard")
        ]
        chunks_df = (
            _index(self._folder)
            .withColumn("shard_start", shard_start)
            .where(F.size("documents") > 0)
        )
        chunk_start = col("shard_start") + col("first_id")
        chunks_df = chunks_df.where(
            (chunk_start < offset_range.stop)
            & (chunk_start + col("n_ids") > offset_range.start)
        )
        return chunks_df.repartition(
            get_shuffle_partitions(self._spark), "shard", "first_id"
        ).mapInArrow(
            partial(_read_documents, self._folder.uri(), self.layout, offset_range),
            "doc_id long, start long, n_tokens long, ids binary",
        )


def _index(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        (folder / "index").path
    )


def _write_shard(
    uri: str,
    layout: Layout,
    encoder: Broadcast[Encoder],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream one shard's documents to a file and yield its index rows."""
    if (first_batch := next(batches, None)) is None:
        return
    shard = first_batch["shard"][0].as_py()
    relative_path = f"shards/{shard:06d}-{uuid4().hex}.bin"
    fs, root = FileSystem.from_uri(uri)
    fs.create_dir(f"{root}/shards")
    with fs.open_output_stream(f"{root}/{relative_path}") as stream:
        for chunk_index, (ids, documents) in enumerate(
            _iter_token_chunks(
                chain([first_batch], batches), encoder.value, layout.chunk_ids
            )
        ):
            index_row = (
                shard,
                relative_path,
                stream.tell(),
                chunk_index * layout.chunk_ids,
                len(ids),
                documents,
            )
            stream.write(layout.encode(ids))
            yield pa.record_batch(
                [[value] for value in index_row], schema=_INDEX_SCHEMA
            )


def _iter_token_chunks(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, chunk_size: int
) -> Iterator[tuple[np.ndarray, list[tuple]]]:
    """Yield chunks of ``chunk_size`` ids (the last may be shorter), each with the documents that start in it."""
    buffer = np.zeros(0, np.uint32)
    n_emitted = 0
    docs_by_chunk = {}
    for batch in iter_blocks(batches, "text"):
        ids, bounds = encoder.encode(batch["text"])
        starts = (bounds[:-1] + n_emitted + len(buffer)).tolist()
        for document in zip(
            batch["doc_id"].to_pylist(), starts, np.diff(bounds).tolist(), strict=True
        ):
            docs_by_chunk.setdefault(document[1] // chunk_size, []).append(document)
        buffer = np.concatenate([buffer, ids])
        while len(buffer) >= chunk_size:
            yield buffer[:chunk_size], docs_by_chunk.pop(n_emitted // chunk_size, [])
            buffer = buffer[chunk_size:]
            n_emitted = n_emitted + chunk_size
    if len(buffer):
        yield buffer, docs_by_chunk.pop(n_emitted // chunk_size, [])


def _read_documents(
    uri: str, layout: Layout, wanted: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for chunk in chain.from_iterable(batch.to_pylist() for batch in batches):
        selected_docs = [
            doc
            for doc in chunk["documents"]
            if chunk["shard_start"] + doc["first_id"] in wanted
        ]
        if not selected_docs:
            continue
        doc_ids, offsets, lengths = (
            np.array([doc[field.name] for doc in selected_docs])
            for field in _DOCUMENT_TYPE
        )
        bounds = lengths_to_bounds(lengths) + offsets[0] - chunk["first_id"]
        with fs.open_input_file(f"{root}/{chunk['file']}") as stream:
            stream.seek(chunk["byte_offset"])
            # The last document may extend into subsequent chunks.
            ids = np.concatenate(
                [layout.decode(stream) for _ in range(0, bounds[-1], layout.chunk_ids)]
            )
        starts = offsets + chunk["shard_start"]
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": starts,
                "n_tokens": lengths,
                "ids": pack_sequences(ids, bounds),
            }
        )
