"""Chat formatting that finds every turn's span by rendering, not by knowing the template.

A template is any function from a list of (role, text) turns to one string.
The conversation is rendered turn by turn; what a rendering adds to the one
before is the turn's span.  A second rendering with a probe in place of the
turn's text shows where in the span the text lies.  A template whose rendering
does not begin with the one before has rewritten history: its spans can't be
trusted for training, so such turns are flagged and carry no loss.

Every rendering starts at the conversation's first turn, as a template may look
at all of it; the work then grows with the square of the conversation's length.
Templates marked ``turn_local`` render each turn by itself.  Their conversations
are rendered in blocks of ``BLOCK`` turns, so the work per turn and the memory
stay bounded.

Defined results: null texts and roles are empty; turns with equal numbers are
ordered by role, then text; repeated rows are repeated turns; rows without a
conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.texts import arrow_type, map_batches

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

BLOCK = 32
PROBE = "\ue000probe\ue001"
TRAINED_ROLE = "assistant"

_ESCAPED = re.compile(r"\\(\\|(?=</?turn>))")
_CONTROL = re.compile(r"\\|(?=</?turn>)")


def escaped(text: str) -> str:
    """Puts a backslash before backslashes and before anything that reads like a turn mark."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1], text)


def turn_local(template: Template) -> Template:
    """Declares that ``template`` renders every turn the same way whatever the other turns are."""
    template.turn_local = True
    return template


@turn_local
def marked_turns(turns: list[Turn]) -> str:
    """The template of this library: ``<turn>role``, a line end, the text, ``</turn>``."""
    return "".join([f"<turn>{escaped(role).replace(chr(10), chr(92) + 'n')}\n{escaped(text)}</turn>\n" for role, text in turns])


def turn_spans(template: Template, turns: list[Turn]) -> list[tuple[str, int, int, bool]]:
    """For each turn: added text, begin and end of the turn's own text in it, history kept.

    A turn that made the template rewrite history gets the whole rendering and no span.
    """
    found = []
    before = template([])
    for k, (role, _) in enumerate(turns):
        now = template(turns[: k + 1])
        probed = template([*turns[:k], (role, PROBE)])
        begin = probed.find(PROBE, len(before))
        kept = now.startswith(before) and probed.startswith(before)
        end = begin + len(now) - len(probed) + len(PROBE)
        if kept and begin >= 0 and end >= begin:
            found.append((now[len(before) :], begin - len(before), end - len(before), True))
        else:
            found.append((now, 0, 0, kept))
        before = now
    return found


def formatted(conversations: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row per turn, in order within each partition, all turns of a conversation in one partition.

    Columns: ``conv_id``, ``formatted`` (what the turn adds to the rendered
    conversation), ``loss_begin`` and ``loss_end`` (code points of it that are
    trained on; equal for none) and ``history_kept``.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    block_size = BLOCK if getattr(template, "turn_local", False) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((c, (r, t)) for b in batches for c, r, t in zip(*(b.column(n).to_pylist() for n in ("conv_id", "role", "text")), strict=True))
        done: list[tuple] = []
        for conv, own in groupby(rows, key=lambda row: row[0]):
            while block := [turn for _, turn in islice(own, block_size)]:
                spans = turn_spans(template, block)
                done += [(conv, s, *((a, b) if role == TRAINED_ROLE else (0, 0)), kept) for (s, a, b, kept), (role, _) in zip(spans, block, strict=True)]
                if len(done) > 1000:
                    yield _turn_batch(done)
                    done = []
        yield _turn_batch(done)

    field = conversations.schema["conv_id"]
    names = ["conv_id", "formatted", "loss_begin", "loss_end", "history_kept"]
    kinds = [arrow_type(field), pa.string(), pa.int64(), pa.int64(), pa.bool_()]

    def _turn_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    schema = f"conv_id {field.dataType.simpleString()}, formatted string, loss_begin long, loss_end long, history_kept boolean"
    return map_batches(turns, run, schema)


def read_turn(text: str) -> Turn:
    """The role and text of one turn as ``marked_turns`` writes it."""
    role, _, body = text.removeprefix("<turn>").removesuffix("</turn>\n").partition("\n")
    return unescaped(re.sub(r"(\\\\)|\\n", lambda m: m[1] or "\n", role)), unescaped(body)


def read_back(turns: DataFrame) -> DataFrame:
    """Per conversation, what the rows of ``formatted`` hold: counts and digests of turns and of trained text.

    Reads turns one by one as ``formatted`` orders them; a conversation of any length takes the memory of one batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(i).to_pylist() for i in range(4)), strict=True))
        done = []
        for conv, own in groupby(rows, key=lambda row: row[0]):
            turns, loss, n, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, text, begin, end in own:
                role, body = read_turn(text)
                turns.update(f"{role}\n{body}\n".encode())
                trained = unescaped(text[begin:end])
                loss.update(trained.encode())
                n, loss_chars, chars = n + 1, loss_chars + len(trained), chars + len(text)
            done.append((conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
        if done:
            ids, *rest = zip(*done, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids, arrow_type(field)), *map(pa.array, rest)], names=names)

    field = turns.schema["conv_id"]
    kind = field.dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return map_batches(turns, run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
