"""Chat formatting in which conversations share the tokens of the turns they begin with."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.tables import stored
from farebox.llm.tokens import encoder

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"

_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_SPAN_SQL = "array<struct<start:long,end:long>>"
FORMATTED = (
    "block int, row long, conv_id long, n_turns int, position long, offset long, "
    f"ids array<int>, loss {_SPAN_SQL}, sees {_SPAN_SQL}"
)


def escape(text: str) -> str:
    """Text in which no control string can occur: each ``<|`` gets a backslash, as do those that have some already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _join(spans: list[tuple[int, int]]) -> list[dict]:
    """Adjoining spans as one."""
    out: list[dict] = []
    for start, end in spans:
        if out and out[-1]["end"] == start:
            out[-1]["end"] = end
        elif end > start:
            out.append({"start": start, "end": end})
    return out


def _emit(tokenizer_file: str):
    """Walk conversations in the order of their turns, and emit what each adds to the one before."""

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file).ids
        path: list[tuple[dict, int, int]] = []  # turns of the last conversation: turn, first and last token in the block
        written = row = 0
        for batch in batches:
            out = []
            for block, conv_id, turns in zip(*(batch[c].to_pylist() for c in ("block", "conv_id", "turns")), strict=True):
                shared = 0
                while shared < min(len(path), len(turns)) and path[shared][0] == turns[shared]:
                    shared += 1
                path = path[:shared]
                position, offset = sum(end - start for _, start, end in path), written
                sees, ids, loss = _join([(start, end) for _, start, end in path]), [], []
                for turn in turns[shared:]:
                    start = len(ids)
                    ids += encode(f"{OPEN}{_escape_role(turn['role'])}\n")
                    content = len(ids)
                    ids += encode(escape(turn["text"]))
                    if turn["role"] == "assistant":
                        loss.append({"start": content, "end": len(ids)})
                    ids += encode(CLOSE)
                    path.append((turn, offset + start, offset + len(ids)))
                written += len(ids)
                out.append((block, row, conv_id, len(turns), position, offset, ids, loss, sees))
                row += 1
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            kinds += [pa.list_(_SPAN)] * 2
            names = ["block", "row", "conv_id", "n_turns", "position", "offset", "ids", "loss", "sees"]
            columns = list(zip(*out, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return emit


def format_conversations(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) as blocks of tokens in which shared beginnings stand once.

    Conversations are sorted by their turns, so those that begin alike are
    neighbours and each block is a prefix tree written depth first. A row holds
    what its conversation adds to the one before: ``ids`` at ``offset`` in its
    block, the first of them at ``position`` in the conversation, ``sees`` (the
    stretches of the block that hold the turns before them, which they may
    attend to besides themselves) and ``loss`` (the assistant texts among ``ids``).
    A turn that several conversations share is trained on once. Blocks stand
    alone: a beginning is written again only where a new block starts.

    Rows of a conversation follow by turn, then role and text; nulls come first.
    A null role or text counts as empty. Repeated rows are repeated turns.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    gathered = stored(
        conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"),
            F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])).alias("path"),
        ),
        "conversation-turns",
    )
    in_order = gathered.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return in_order.select(F.spark_partition_id().alias("block"), "conv_id", "turns").mapInArrow(
        _emit(tokenizer_file), FORMATTED
    )


def read_back(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Each conversation as its tokens say, to check a formatted table.

    Returns conv_id, n_turns, turns_sha256 (of role, text and a line break after each), loss_chars
    and loss_sha256 (of all assistant texts in turn) and formatted_chars.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(tokenizer_file).decode
        block, ids, spans = None, [], []
        for batch in batches:
            out = []
            names = ("block", "conv_id", "position", "ids", "loss")
            for own, conv_id, position, new, loss in zip(*(batch[c].to_pylist() for c in names), strict=True):
                if own != block:
                    block, ids, spans = own, [], []
                ids = ids[:position] + new
                spans = [s for s in spans if s[1] <= position]
                spans += [(position + s["start"], position + s["end"]) for s in loss]
                text, digest = decode(ids), hashlib.sha256()
                turns = text.split(OPEN)[1:]
                for turn in turns:
                    role, _, content = turn.removesuffix(CLOSE).partition("\n")
                    digest.update(f"{_unescape_role(role)}\n{unescape(content)}\n".encode())
                trained = "".join(unescape(decode(ids[a:b])) for a, b in spans)
                loss_digest = hashlib.sha256(trained.encode()).hexdigest()
                out.append((conv_id, len(turns), digest.hexdigest(), len(trained), loss_digest, len(text)))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            labels = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            columns = list(zip(*out, strict=True)) or [()] * len(labels)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], labels)

    in_order = formatted.repartition("block").sortWithinPartitions("block", "row")
    return in_order.mapInArrow(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
