"""Turns threads in which people quote each other into conversations in the order of their replies.

Quoted lines start with one ``>`` per level of nesting. They are removed, but first they tell which
message is being answered: quoted and original passages are normalised, hashed and joined within
their conversation. Everything here is a built-in expression, and no step holds a whole
conversation, so one of them may be as large as it likes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplake.llm.columns import let, with_struct_fields
from hoplake.operators.joins import join_materialized, join_summary
from hoplake.operators.ranking import top_per_group, with_running_totals
from hoplake.scratch import materialize

_QUOTE_PREFIX_PATTERN = r"^[ \t>]*>"
# The line that mail programs and forums put before a quotation, like "On Monday, Kim wrote:".
_ATTRIBUTION_PATTERN = (
    r"(?i)(?:\b(?:wrote|writes|said|a écrit|escribió)|\bschrieb\b.{0,80})\h?:\s*$"
)
_SENTENCE_END_PATTERN = r"[.!?…।؟][\p{Pe}\p{Pi}\p{Pf}\x22']*(?:[\h\v]|$)|[。！？]"
# The ways to cut a message into passages, as bits. Each of them covers the whole message once.
_SEGMENT_FLAGS = _LINE, _PARAGRAPH, _LINE_SENTENCE, _PARAGRAPH_SENTENCE = 1, 2, 4, 8


def format_conversations(messages: DataFrame, part_size: int = 200) -> DataFrame:
    """Conversations without quotations, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A row is one ``part`` of a conversation, from 0, with up to ``part_size`` ``messages``, the
    ``reply_count`` among them, and a ``transcript`` of those that have words of their own. A
    message has the turn that it is a ``reply_to``, the first turn of its ``thread`` and its
    ``depth`` there. One that quotes nothing findable starts a thread. Threads follow each other by
    their first turn, and within one, messages go by depth and turn: a reply follows its original.

    Repeated rows count once. Null turns come last, equal turns are ordered by a hash of their
    content, and rows without a ``conv_id`` form one conversation. A null role reads ``unknown``.
    """
    parsed = materialize(parse_messages(messages))
    links = materialize(link_quotations(parsed))
    threaded = (
        parsed.select("message")
        .distinct()
        .join(_resolve_threads(links), "message", "left")
    )
    placed = threaded.select(
        "message",
        "message.conv_id",
        F.col("original.turn").alias("reply_to"),
        F.coalesce("ancestor", "message").alias("thread"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
    )
    order = ["thread", "depth", "message"]
    numbered = with_running_totals(placed, ["conv_id"], order, {"position": F.lit(1)})

    entry = F.struct(
        "position",
        "message.turn",
        "role",
        "text",
        "reply_to",
        F.col("thread.turn").alias("thread"),
        "depth",
    )
    part = F.floor((F.col("position") - 1) / part_size).alias("part")
    texts = parsed.drop("passages").dropDuplicates(["message"])
    entries = texts.join(numbered, "message").select(
        "conv_id", part, entry.alias("entry")
    )
    parts = entries.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list("entry")).alias("messages"),
        F.count_if(F.col("entry.depth") > 0).alias("reply_count"),
    )
    return parts.withColumn("transcript", _render_transcript(F.col("messages")))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Each row's ``role``, own ``text`` and ``passages``, under a key ``message`` in turn order.

    From here on a quotation is only a hash, so no quoted text is ever stored or shuffled.
    """
    key = F.struct(
        "conv_id",
        F.col("turn").isNull().alias("lacks_turn"),
        "turn",
        F.xxhash64(F.isnull("role"), "role", "text").alias("content_hash"),
    )

    def parts_of(lines: Column) -> Column:
        return F.struct(
            _strip_quotations(lines).alias("text"),
            _extract_passages(lines).alias("passages"),
        )

    keyed = messages.select(key.alias("message"), "role", "text")
    return with_struct_fields(
        keyed, let(_parse_lines(F.col("text")), parts_of), ["text", "passages"]
    )


def link_quotations(parsed: DataFrame) -> DataFrame:
    """The ``original`` that each quoting ``message`` answers, and the ``level`` of that quotation.

    A passage's original is the first message of the conversation that wrote it itself, if that
    came earlier. For a whole line or paragraph, a message that has it whole goes before one that
    has it as a sentence among others. Of several originals, a message answers the one quoted at the
    outermost level, then the one quoted at the greatest length, and then the latest.
    """

    def if_cut(cuts: int, name: str) -> Column:
        return F.when(F.col("cuts").bitwiseAND(cuts) != 0, F.col(name))

    passages = parsed.select("message", "message.conv_id", F.inline("passages"))
    keys = ["conv_id", "passage_hash"]
    whole = _LINE | _PARAGRAPH
    originals = (
        passages.filter("level = 0")
        .groupBy(*keys)
        .agg(
            F.min("message").alias("first"),
            F.min(if_cut(whole, "message")).alias("first_whole"),
        )
        .withColumn("first_whole", F.nullif("first_whole", "first"))
    )
    first_whole = if_cut(whole, "first_whole")
    original = F.when(first_whole < F.col("message"), first_whole).otherwise(
        F.col("first")
    )
    quoted = (
        join_summary(passages.filter("level > 0"), originals, keys)
        .withColumn("original", original)
        .filter(F.col("original") < F.col("message"))
        .groupBy("message", "original", "level")
        .agg(
            F.greatest(*(F.sum(if_cut(cut, "length")) for cut in _SEGMENT_FLAGS)).alias(
                "length"
            )
        )
    )
    preferred = ["level", F.desc("length"), F.desc("original")]
    return top_per_group(quoted, ["message"], preferred, 1).select(
        "message", "original", "level"
    )


def _strip_quotations(lines: Column) -> Column:
    """A message without its quoted lines, their attributions and the gaps that they leave."""
    own = F.filter(lines, lambda line: (line["level"] == 0) & ~line["is_attribution"])
    tidy = F.regexp_replace(F.array_join(own["body"], "\n"), r"\n{3,}", "\n\n")
    return F.btrim(tidy, F.lit("\n"))


def _parse_lines(text: Column) -> Column:
    """Each line's ``level`` of quotation, its ``body``, and whether it ``is_attribution``."""

    def parse(line: Column) -> Column:
        marks = F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0)
        level = F.regexp_count(marks, F.lit(">"))
        body = F.regexp_replace(line, _QUOTE_PREFIX_PATTERN, "")
        return F.struct(level.alias("level"), body.alias("body"))

    def mark_attributions(lines: Column) -> Column:
        def mark(line: Column, place: Column) -> Column:
            after = F.get(lines, place + 1)
            later = F.get(lines, place + 2)
            skips_blank = (F.trim(after["body"]) == "") & (
                later["level"] > line["level"]
            )
            leads_in = F.coalesce(
                (after["level"] > line["level"]) | skips_blank, F.lit(False)
            )
            return line.withField(
                "is_attribution", leads_in & line["body"].rlike(_ATTRIBUTION_PATTERN)
            )

        return F.transform(lines, mark)

    lines = F.split(F.coalesce(text, F.lit("")), r"\r?\n")
    return let(F.transform(lines, parse), mark_attributions)


def _extract_passages(lines: Column) -> Column:
    """A message's distinct lines, paragraphs and sentences: ``level``, hash, ``length``, ``cuts``.

    Only letters and digits count, in lower case. A line or a sentence finds a message that is
    quoted in part, and a paragraph or its sentences find one whose lines were wrapped anew.
    """

    def normalised(line: Column) -> Column:
        # No line holds a line feed, which is thus free to mark where sentences end.
        marked = F.regexp_replace(F.lower(line["body"]), _SENTENCE_END_PATTERN, "\n")
        content = F.ltrim(
            F.regexp_replace(marked, r"[^\p{L}\p{N}\n]+", ""), F.lit("\n")
        )
        content = F.when(line["is_attribution"], "").otherwise(content)
        return F.struct(line["level"].alias("level"), content.alias("content"))

    def cut_every_way(lines: Column) -> Column:
        def edges(step: int) -> Column:
            def is_edge(place: Column) -> Column:
                line = lines[place]
                beside = F.get(lines, place + step)
                goes_on = (beside["level"] == line["level"]) & (beside["content"] != "")
                return (line["content"] != "") & ~F.coalesce(goes_on, F.lit(False))

            return F.filter(F.sequence(F.lit(0), F.size(lines) - 1), is_edge)

        def paragraph(first: Column, last: Column) -> Column:
            contents = F.transform(
                F.sequence(first, last), lambda place: lines[place]["content"]
            )
            return lines[first].withField("content", F.array_join(contents, ""))

        filled = F.filter(lines, lambda line: line["content"] != "")
        paragraphs = F.zip_with(edges(-1), edges(1), paragraph)
        return F.concat(
            with_sentences(filled, _LINE, _LINE_SENTENCE),
            with_sentences(paragraphs, _PARAGRAPH, _PARAGRAPH_SENTENCE),
        )

    def with_sentences(wholes: Column, whole_cut: int, sentence_cut: int) -> Column:
        def of(whole: Column) -> Column:
            level, content = whole["level"], whole["content"]
            sentences = F.array_remove(F.split(content, "\n"), "")
            parts = F.transform(
                sentences, lambda sentence: hashed(level, sentence, sentence_cut)
            )
            return F.array_append(
                parts, hashed(level, F.replace(content, F.lit("\n")), whole_cut)
            )

        return F.flatten(F.transform(wholes, of))

    def hashed(level: Column, content: Column, cut: int) -> Column:
        return F.struct(
            level.alias("level"),
            F.xxhash64(content).alias("passage_hash"),
            F.length(content).alias("length"),
            F.lit(cut).alias("cuts"),
        )

    def distinct(ordered: Column) -> Column:
        return F.filter(
            ordered, lambda one, place: ~one.eqNullSafe(F.get(ordered, place - 1))
        )

    def merge_cuts(ordered: Column) -> Column:
        def merged(one: Column, place: Column) -> Column:
            def cut_at(step: int) -> Column:
                other = F.get(ordered, place + step)
                is_same = other.dropFields("cuts") == one.dropFields("cuts")
                return F.when(is_same, other["cuts"]).otherwise(0)

            cuts = sum(map(cut_at, range(1, len(_SEGMENT_FLAGS))), one["cuts"])
            return F.when(cut_at(-1) == 0, one.withField("cuts", cuts))

        return F.filter(F.transform(ordered, merged), lambda one: one.isNotNull())

    passages = let(F.transform(lines, normalised), cut_every_way)
    return let(let(F.sort_array(passages), distinct), merge_cuts)


def _resolve_threads(links: DataFrame) -> DataFrame:
    """Add to each link the ``ancestor`` that starts its thread and its ``depth`` below that.

    Each pass lets a message take over its ancestor's ancestor, so the passes grow with the
    logarithm of the longest chain. Originals come earlier than replies, which rules out cycles.
    """
    first_step = {"ancestor": F.col("original"), "depth": F.lit(1).cast("long")}
    reach = links.select("message", "original").withColumns(first_step)
    while True:
        above = reach.select("message", "ancestor", "depth").toDF(
            "ancestor", "further", "climb"
        )
        jumped = materialize(
            join_materialized(reach, above, ["ancestor"], "left").select(
                "message",
                "original",
                F.coalesce("further", "ancestor").alias("ancestor"),
                (F.col("depth") + F.coalesce("climb", F.lit(0))).alias("depth"),
                F.col("further").isNotNull().alias("has_moved"),
            )
        )
        reach = jumped.drop("has_moved")
        if jumped.filter("has_moved").isEmpty():
            return reach


def _render_transcript(messages: Column) -> Column:
    def render(message: Column) -> Column:
        role = F.coalesce(message["role"], F.lit("unknown"))
        return F.concat(
            F.lit("<|"), role, F.lit("|>\n"), message["text"], F.lit("<|end|>\n")
        )

    spoken = F.filter(messages, lambda message: message["text"].rlike(r"\S"))
    return F.array_join(F.transform(spoken, render), "")
