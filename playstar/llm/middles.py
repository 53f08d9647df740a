"""Reorders documents for training on filling in the middle, with texts stored as seekable compressed frames.

A text is kept as independent zstandard frames, each with the number of lines and
characters before it. To cut a text after a given line, only the frame that holds the
cut is decompressed; all others move to their new place as they are. Readers
decompress one frame after the other, so the memory needed doesn't grow with a text.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_FRAMES = pa.list_(pa.struct([("lines_before", pa.int64()), ("chars_before", pa.int64()), ("data", pa.binary())]))


def _chars(data: bytes) -> int:
    """The number of code points: the bytes that don't continue one."""
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


def _frames(text: bytes, compress) -> Iterator[dict]:
    start = lines = chars = 0
    while start < len(text):
        end = min(start + FRAME_BYTES, len(text))
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        part = text[start:end]
        yield {"lines_before": lines, "chars_before": chars, "data": compress(part)}
        start, lines, chars = end, lines + part.count(b"\n"), chars + _chars(part)


def store_frames(docs: DataFrame) -> DataFrame:
    """doc_id and the text as ``frames``, with its lines, characters and whether it holds a marker.

    A line ends after its newline; what follows the last newline is a line too. Null
    counts as empty, and an empty text has no frames and no lines.
    """
    def stored(batches):
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            rows = []
            for text in batch.column("text").cast(pa.large_binary()):
                text = text.as_py() or b""
                rows.append({"frames": list(_frames(text, compress)), "chars": _chars(text),
                             "lines": text.count(b"\n") + (text[-1:] not in (b"", b"\n")),
                             "has_marker": any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE))})
            columns = pa.Table.from_pylist(rows, pa.schema([("frames", _FRAMES), ("chars", pa.int64()), ("lines", pa.int64()),
                                                            ("has_marker", pa.bool_())]))
            for part in columns.add_column(0, "doc_id", batch.column("doc_id")).to_batches():
                yield part

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        stored, f"doc_id {kind}, frames array<struct<lines_before: long, chars_before: long, data: binary>>, "
                "chars long, lines long, has_marker boolean")


def _cut(frames: list[dict], lines: int, total: tuple[int, int], codec) -> tuple[list[bytes], int, list[dict]]:
    """The compressed frames of the first ``lines`` lines, their characters, and the frames of the rest."""
    if lines == frames[0]["lines_before"]:
        return [], frames[0]["chars_before"], frames
    if lines == total[0]:
        return [frame["data"] for frame in frames], total[1], []
    compress, decompress = codec
    at = bisect_left(frames, lines, key=lambda frame: frame["lines_before"]) - 1
    frame = frames[at]
    part = decompress(frame["data"])
    ends = np.flatnonzero(np.frombuffer(part, np.uint8) == 10)
    end = int(ends[lines - frame["lines_before"] - 1]) + 1
    head, tail = part[:end], part[end:]
    chars = frame["chars_before"] + _chars(head)
    rest = [{"lines_before": lines, "chars_before": chars, "data": compress(tail)}] if tail else []
    return [f["data"] for f in frames[:at]] + [compress(head)], chars, rest + frames[at + 1:]


def fill_in_middle(frames: DataFrame, rate: float = 1.0, suffix_first: float = 0.5, seed: int = 7) -> DataFrame:
    """Cut each text at two lines and put the middle last; takes the result of ``store_frames``.

    A hash of the seed and the document's id draws the two cuts, whether the document
    is changed at all (with probability ``rate``) and whether the suffix comes first
    (form ``spm``, with probability ``suffix_first``) or the prefix (``psm``). Texts that are
    empty or hold a marker stay ``plain``. Repeated rows get the same result each; an
    empty table gives no rows.

    Returns doc_id, lines, form, prefix_chars and middle_chars (null if plain), and
    ``output``, the frames of the new text. A marker has a frame of its own.
    """
    def moved(batches):
        codec = zstandard.ZstdCompressor(level=1).compress, zstandard.ZstdDecompressor().decompress
        prefix_mark, suffix_mark, middle_mark = map(codec[0], (PREFIX, SUFFIX, MIDDLE))
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                digest = hashlib.sha256(f"{seed}:{row['doc_id']}".encode()).hexdigest()
                draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
                lines, parts = row["lines"], row["frames"]
                new = {"doc_id": row["doc_id"], "lines": lines, "form": "plain", "prefix_chars": None, "middle_chars": None}
                if not parts or row["has_marker"] or draws[2] % 100 >= 100 * rate:
                    rows.append(new | {"output": [frame["data"] for frame in parts]})
                    continue
                first, second = sorted(draw % (lines + 1) for draw in draws[:2])
                total = (lines, row["chars"])
                prefix, prefix_chars, rest = _cut(parts, first, total, codec)
                middle, middle_end, rest = _cut(rest, second, total, codec) if rest else ([], prefix_chars, [])
                suffix = [frame["data"] for frame in rest]
                new |= {"prefix_chars": prefix_chars, "middle_chars": middle_end - prefix_chars}
                if draws[3] % 100 < 100 * suffix_first:
                    rows.append(new | {"form": "spm", "output": [suffix_mark, *suffix, prefix_mark, *prefix, middle_mark, *middle]})
                else:
                    rows.append(new | {"form": "psm", "output": [prefix_mark, *prefix, suffix_mark, *suffix, middle_mark, *middle]})
            kinds = [(name, pa.int64()) for name in ("lines", "prefix_chars", "middle_chars")]
            schema = pa.schema([batch.schema.field("doc_id"), kinds[0], ("form", pa.string()), *kinds[1:], ("output", pa.list_(pa.binary()))])
            yield from pa.Table.from_pylist(rows, schema).to_batches()

    kind = frames.schema["doc_id"].dataType.simpleString()
    return frames.mapInArrow(moved, f"doc_id {kind}, lines long, form string, prefix_chars long, middle_chars long, output array<binary>")


def read_frames(frames: list[bytes]) -> Iterator[bytes]:
    """The text of ordered frames, piece by piece."""
    decompress = zstandard.ZstdDecompressor().decompress
    return map(decompress, frames)


def restored(output: list[bytes], form: str) -> Iterator[bytes]:
    """The original text, piece by piece, from the frames of a changed one."""
    if form == "plain":
        return read_frames(output)
    parts, current = {}, None
    mark = zstandard.ZstdDecompressor().decompress
    for frame in output:
        # Frames of text are never a marker, as texts with markers stay plain; few frames are as short as one.
        name = mark(frame) if len(frame) < 32 else b""
        if name in (PREFIX, SUFFIX, MIDDLE):
            current = parts.setdefault(name, [])
        else:
            current.append(frame)
    return read_frames(parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX])


def _digest(pieces: Iterator[bytes]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece)
    return digest.hexdigest()


def reordered_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's cuts and form, with digests of its new text and of the text restored from it."""
    def digests(batches):
        for batch in batches:
            forms, outputs = batch.column("form").to_pylist(), batch.column("output").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([_digest(read_frames(output)) for output in outputs], pa.string()),
                 pa.array([_digest(restored(output, form)) for output, form in zip(outputs, forms)], pa.string())],
                [*batch.schema.names[:-1], "output_sha256", "restored_sha256"])

    changed = fill_in_middle(store_frames(spark.read.parquet(f"{folder}/documents.parquet"))).withColumnRenamed("lines", "n")
    return changed.mapInArrow(digests, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                                       "output_sha256 string, restored_sha256 string")
