"""SentencePiece encoding and decoding, with chunks deduplicated before tokenization.

If no piece in a model spans a word and the following space, text can be split on spaces and each
chunk tokenized independently. A corpus has far fewer distinct chunks than words, so:

1. Each block of documents is converted to a *layout*, which records the chunk at each position,
   and *requests* for its distinct chunks.
2. Requests are hash-partitioned by chunk. Each bucket is one partition of the table of distinct
   chunks: it tokenizes every chunk once and emits a *response* for each requesting block.
3. Responses are shuffled back to their block and joined to its layout by position.

Rows hold compressed arrays, since one row per word would be many times larger than the text.
"""

import os
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from claimloom.llm import batches
from claimloom.llm.columns import text_or_empty

DEFAULT_MODEL = "piece_bpe_32k.model"

# Bytes of text per block. Bounds memory use in all three steps.
BLOCK_BYTES = 8 << 20

# Every block requests the most common words. To keep these hot keys from skewing their buckets, a
# large corpus uses several tables, each serving about this many blocks.
BLOCKS_PER_TABLE = 4_096

_MARKER = "▁"
_CHUNKS_PER_SLICE = 1 << 16
_CHUNKS_PER_CALL = 1 << 15

# Layout messages have a null `bucket`. They carry `doc_ids`, and each chunk's bucket in `asked`.
_MESSAGE = pa.schema(
    {
        "address": pa.int64(),
        "block": pa.int64(),
        "bucket": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "asked": pa.binary(),
        "lengths": pa.binary(),
        "values": pa.binary(),
    }
)


def read_model(path: str | None = None) -> bytes:
    """Read a model file, defaulting to :data:`DEFAULT_MODEL` in ``$TOKENIZER_DIR``."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()


def _require_word_bound_pieces(processor: SentencePieceProcessor) -> None:
    pieces = processor.id_to_piece(list(range(len(processor))))
    marks_first_word = processor.encode("a b") == processor.encode(
        "a"
    ) + processor.encode("b")
    if not marks_first_word or any(
        _MARKER in piece.lstrip(_MARKER) for piece in pieces
    ):
        raise ValueError(
            "The model must mark the start of every word, and no piece may cross one."
        )


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Varint-encode small integers in byte planes, lowest seven bits first, then apply zstd."""
    planes, remaining = [], numbers.astype(np.uint32)
    while len(remaining):
        has_more = remaining > 127
        planes.append(remaining.astype(np.uint8) | has_more.view(np.uint8) << 7)
        remaining = remaining.compress(has_more) >> 7
    return zstandard.compress(b"".join([len(numbers).to_bytes(4), *planes]), 1)


def _decompress_ints(packed: pa.Scalar) -> np.ndarray:
    def decode_planes(planes: np.ndarray, count: int) -> np.ndarray:
        numbers = (planes[:count] & 127).astype(np.int32)
        if len(continuation_indices := np.flatnonzero(planes[:count] > 127)):
            numbers[continuation_indices] |= (
                decode_planes(planes[count:], len(continuation_indices)) << 7
            )
        return numbers

    payload = zstandard.decompress(packed.as_py())
    return decode_planes(
        np.frombuffer(payload, np.uint8, offset=4), int.from_bytes(payload[:4])
    )


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, returning all chunks in order and the chunk count per text.

    Each split removes the first space after a word; the model restores it as the marker it
    prepends to every input. A space that ends the text is kept, since no chunk would follow it.
    """
    data, offsets = batches.text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    spaces = np.flatnonzero(data == ord(" "))
    spaces = spaces[~is_boundary[spaces] & ~is_boundary[spaces + 1]]
    marker_bytes = enumerate(reversed(_MARKER.encode()), 1)
    after_marker = np.all(
        [data.take(spaces - n, mode="clip") == byte for n, byte in marker_bytes], 0
    )
    splits = spaces[(data[spaces - 1] != ord(" ")) & ~after_marker]

    non_empty = np.diff(offsets) > 0
    splits_before = np.searchsorted(splits, offsets)
    text_starts = (offsets - splits_before)[:-1]
    starts = np.insert(
        splits - np.arange(len(splits)),
        splits_before[:-1][non_empty],
        text_starts[non_empty],
    )
    chunks = batches.binary_array(
        np.delete(data, splits), np.append(starts, len(data) - len(splits))
    )
    return chunks, np.diff(splits_before) + non_empty


def _build_block_messages(
    docs: pa.RecordBatch, block: int, table_id: int, n_buckets: int
) -> pa.RecordBatch:
    """Step 1: build a block's layout message and its request to each bucket."""
    split_results = [
        split_chunks(docs["text"][span])
        for span in batches.split_by_text_bytes(docs["text"])
    ]
    encoded = pc.dictionary_encode(
        pa.concat_arrays([chunks for chunks, _ in split_results])
    )
    data, offsets = batches.text_bytes(encoded.dictionary)
    chunk_buckets = (
        batches.hash_spans(data, offsets[:-1], np.diff(offsets)) % n_buckets
    ).astype(np.uint16)

    # Frequent chunks get small codes. Singletons all get code 0 and are listed in input order.
    frequencies = np.bincount(encoded.indices.to_numpy())
    by_rank = np.lexsort((np.where(frequencies > 1, chunk_buckets, 0), -frequencies))
    codes = np.empty(len(frequencies), np.int32)
    codes[by_rank] = np.arange(1, len(frequencies) + 1)
    codes[frequencies == 1] = 0
    layout = {
        "address": -1 - block,
        "doc_ids": docs["doc_id"].to_pylist(),
        "asked": _compress_ints(chunk_buckets[by_rank]),
        "lengths": _compress_ints(
            np.concatenate([counts for _, counts in split_results])
        ),
        "values": _compress_ints(codes[encoded.indices.to_numpy()]),
    }
    order = by_rank[np.argsort(chunk_buckets[by_rank], kind="stable")]
    data, offsets = batches.text_bytes(encoded.dictionary.take(order))
    bucket_ids, bucket_starts = np.unique(chunk_buckets[order], return_index=True)
    requests = (
        {
            "address": table_id * n_buckets + bucket_id,
            "bucket": bucket_id,
            "lengths": _compress_ints(np.diff(offsets[start : end + 1])),
            "values": zstandard.compress(data[offsets[start] : offsets[end]]),
        }
        for bucket_id, (start, end) in zip(
            bucket_ids.tolist(), pairwise([*bucket_starts.tolist(), len(order)])
        )
    )
    messages = [{**message, "block": block} for message in (layout, *requests)]
    return pa.RecordBatch.from_pylist(messages, _MESSAGE)


def _decode_requested_chunks(lengths: pa.Scalar, values: pa.Scalar) -> pa.Array:
    data = np.frombuffer(zstandard.decompress(values.as_py()), np.uint8)
    return batches.binary_array(
        data, batches.lengths_to_offsets(_decompress_ints(lengths))
    )


def _tokenize_requests(
    requests: pa.RecordBatch, processor: SentencePieceProcessor
) -> pa.RecordBatch:
    """Step 2: replace the chunks in one bucket's requests with their token ids."""
    requested_chunks = list(
        map(_decode_requested_chunks, requests["lengths"], requests["values"])
    )
    encoded = pc.dictionary_encode(pa.concat_arrays(requested_chunks))
    unique_chunks = encoded.dictionary
    chunk_batches = (
        unique_chunks[n : n + _CHUNKS_PER_CALL]
        for n in range(0, len(unique_chunks), _CHUNKS_PER_CALL)
    )
    tokenized = (
        processor.encode(chunks.to_pylist(), num_threads=1) for chunks in chunk_batches
    )
    token_table = pa.concat_arrays(
        [pa.array(ids, pa.list_(pa.int32())) for ids in tokenized]
    )

    lengths, values = [], []
    for start, end in pairwise(
        batches.lengths_to_offsets(
            [len(chunks) for chunks in requested_chunks]
        ).tolist()
    ):
        ids = token_table.take(encoded.indices[start:end])
        lengths.append(_compress_ints(pc.list_value_length(ids).to_numpy()))
        values.append(_compress_ints(ids.flatten().to_numpy()))
    return pa.record_batch(
        [*requests.columns[:-2], lengths, values], schema=requests.schema
    )


def _assemble_token_ids(
    messages: pa.RecordBatch, bos_ids: list[int], eos_ids: list[int]
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Step 3: yield a block's document and token ids from its layout and bucket-sorted responses."""
    # Treat the BOS and EOS ids as two extra chunks, appended after the responses.
    responses = messages[1:]
    lengths = np.concatenate(
        [*map(_decompress_ints, responses["lengths"]), [len(bos_ids), len(eos_ids)]]
    )
    ids = np.concatenate(
        [
            *map(_decompress_ints, responses["values"]),
            np.array(bos_ids + eos_ids, np.int32),
        ]
    )
    starts = batches.lengths_to_offsets(lengths)

    chunk_buckets = _decompress_ints(messages["asked"][0])
    ranks = _decompress_ints(messages["values"][0]) - 1
    singletons = np.flatnonzero(ranks < 0)
    ranks[singletons] = np.arange(
        len(chunk_buckets) - len(singletons), len(chunk_buckets)
    )
    rank_to_index = np.empty(len(chunk_buckets), np.int32)
    rank_to_index[np.argsort(chunk_buckets.astype(np.uint16), kind="stable")] = (
        np.arange(len(chunk_buckets))
    )

    doc_ids = messages["doc_ids"][0].values
    counts = _decompress_ints(messages["lengths"][0])
    bounds = batches.lengths_to_offsets(counts)
    bos_eos_indices = np.tile([len(lengths) - 2, len(lengths) - 1], len(counts))
    chunk_indices = np.insert(
        rank_to_index[ranks], np.repeat(bounds, 2)[1:-1], bos_eos_indices
    )
    bounds = batches.lengths_to_offsets(counts + 2)
    for span in batches.split_by_size(counts + 2, _CHUNKS_PER_SLICE):
        chunk_offsets = bounds[span.start : span.stop + 1]
        chunks = chunk_indices[chunk_offsets[0] : chunk_offsets[-1]]
        token_ids = ids[batches.concat_ranges(starts[chunks], lengths[chunks])]
        offsets = batches.lengths_to_offsets(lengths[chunks])[
            chunk_offsets - chunk_offsets[0]
        ]
        yield doc_ids[span], batches.list_array(token_ids, offsets)


def _decode_ids(ids: pa.Array, processor: SentencePieceProcessor) -> pa.Array:
    return pa.array(map(processor.decode, batches.iter_lists(ids)), pa.string())


def encode_documents(
    docs: DataFrame,
    model: bytes,
    *,
    add_bos: bool = True,
    add_eos: bool = True,
    as_bytes: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode ``(doc_id, text)`` rows as ``(doc_id, ids)``, matching SentencePiece on the full text.

    ``ids`` is an array or, with ``as_bytes``, the little-endian 32-bit integers used for training.
    ``with_decoded`` adds a ``decoded`` column, which is cheaper than calling :func:`decode` later.

    A null or empty text yields only the BOS and EOS ids, and a very long text enlarges its block.
    Document ids pass through, so they may be null or duplicated, and duplicate rows each produce an
    output row. Other columns are ignored, and empty input produces empty output. Row order is not
    preserved.
    """
    processor = SentencePieceProcessor(model_proto=model)
    _require_word_bound_pieces(processor)
    bos_ids = processor.encode("", add_bos=add_bos)
    eos_ids = processor.encode("", add_eos=add_eos)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))
    block_bytes = BLOCK_BYTES
    n_blocks = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    n_tables = -(-n_blocks // BLOCKS_PER_TABLE)
    n_buckets = min(n_blocks, BLOCKS_PER_TABLE)

    def build_messages(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for index, block in enumerate(
            batches.rebatch_by_text_bytes(record_batches, block_bytes)
        ):
            yield _build_block_messages(
                block,
                partition_id << 32 | index,
                (partition_id + index) % n_tables,
                n_buckets,
            )

    def tokenize_buckets(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = SentencePieceProcessor(model_proto=model)
        for group in batches.iter_groups(record_batches, "address"):
            yield (
                group
                if group["address"][0].as_py() < 0
                else _tokenize_requests(group, tokenizer)
            )

    def assemble_documents(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decoder = SentencePieceProcessor(model_proto=model)
        for messages in batches.iter_groups(record_batches, "block"):
            for doc_ids, ids in _assemble_token_ids(messages, bos_ids, eos_ids):
                columns = {"doc_id": doc_ids, "ids": ids}
                if as_bytes:
                    data = ids.values.to_numpy().astype("<u4").view(np.uint8)
                    columns["ids"] = batches.binary_array(
                        data, 4 * ids.offsets.to_numpy()
                    )
                if with_decoded:
                    columns["decoded"] = _decode_ids(ids, decoder)
                yield pa.record_batch(columns)

    output_schema = f"doc_id long, ids {'binary' if as_bytes else 'array<int>'}"
    return (
        # Sort so that a retried task produces the same blocks as its first attempt.
        texts.sortWithinPartitions("doc_id", "text")
        .mapInArrow(build_messages, from_arrow_schema(_MESSAGE))
        .repartition("address")
        .sortWithinPartitions("address")
        .mapInArrow(tokenize_buckets, from_arrow_schema(_MESSAGE))
        .repartition("block")
        .sortWithinPartitions("block", "bucket")
        .mapInArrow(
            assemble_documents,
            f"{output_schema}, decoded string" if with_decoded else output_schema,
        )
    )


def decode(ids: Column | str, model: bytes) -> Column:
    """Decode an array of token ids to text. A null array decodes to an empty string."""

    @arrow_udf("string")
    def decoded(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        return (_decode_ids(array, processor) for array in arrays)

    return decoded(ids)
