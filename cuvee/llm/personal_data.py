"""Personal data: well-formed identifiers, and unseen ones that their context gives away.

Emails, addresses, card and phone numbers are found by pattern. They then act as seeds: the one, two and three
words before them are candidate patterns, and patterns and instances form a graph whose scores are computed in
turns, as in Snowball (Agichtein and Gravano, 2000): identifiers found by one pattern support others. Patterns
that nearly always precede one kind of identifier mark the other numbers and codes that follow them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.spans import SPANS, SpanRule, all_spans, describe_spans, find_spans, mask_spans, pieces, scan
from cuvee.llm.texts import broadcast_if_small
from cuvee.session import checkpoint_root
from cuvee.sources.tables import read_table


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


#: Possessive repeats and the look-behinds keep long runs of letters or digits from being tried again
#: from each of their characters; they find what the plain patterns find.
RULES = (
    SpanRule("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    SpanRule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".",
             lambda hit: hit.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")),
    SpanRule("card", r"[0-9](?:[ -]?[0-9])++", "",
             lambda hit: F.length(_digits(hit)).between(12, 19) & F.call_function("luhn_check", _digits(hit))),
    SpanRule("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", lambda hit: F.length(_digits(hit)).between(9, 15)),
)

#: Identifier-like pieces of text: phone-like and long spaced numbers, and words with a digit or an at sign.
SLOT = (r"\+[0-9][ ().0-9-]+[0-9]|[0-9](?:[ -]?[0-9]){11,}+|"
        r"(?:(?<![A-Za-z0-9._%+@/:=-])|\G)(?=[A-Za-z._%+/:=-]*+[0-9@])[A-Za-z0-9._%+@/:=-]*[A-Za-z0-9]")
#: Words before an identifier that make up its longest pattern, and how much of a word's end counts.
CONTEXT_WORDS, WORD_CHARS = 3, 64
#: Where so many characters hold enough words, those further back are not looked at.
NEAR_CHARS = 96
#: Digits that an unseen identifier has at least.
MIN_DIGITS = 6
#: Different trusted identifiers of one kind that a pattern must precede, its least confidence, and scoring rounds.
MIN_SEEDS, MIN_CONFIDENCE, ROUNDS = 8, 0.8, 5
#: While scores are computed, patterns that are right more often than wrong lend trust. Many weak ones would add up
#: to full trust in any common number.
LENDS_TRUST = 0.5


def _kind_of(text: Column) -> Column:
    """The kind whose pattern the whole text matches, else null."""
    kind = F.lit(None).cast("string")
    for rule in reversed(RULES):
        kind = F.when(text.rlike(f"^(?:{rule.pattern})$") & rule.matches(text), rule.kind).otherwise(kind)
    return kind


def _last_words(text: Column) -> Column:
    """The last words of a text, each after a blank, and a blank if the text ends with one."""
    near = F.right(text, F.lit(NEAR_CHARS))
    enough = near.rlike(rf"(?:\s\S++){{{CONTEXT_WORDS},}}\s*+$")
    words = F.split(F.regexp_replace(F.when(enough, near).otherwise(text), r"\s++", " "), " ", -1)
    last = F.slice(words, F.greatest(F.size(words) - CONTEXT_WORDS, F.lit(1)), F.lit(CONTEXT_WORDS + 1))
    return F.array_join(F.transform(last, lambda w: F.right(w, F.lit(WORD_CHARS))), " ")


def _slots(text: Column) -> Column:
    """Identifier-like pieces with the last words before them, however far back those are, and their places."""
    def step(state: Column, piece: Column) -> tuple[Column, Column, Column]:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        before = F.concat(state["before"], piece["gap"])
        context = F.lower(F.regexp_extract(_last_words(before), rf"(?<!\S)((?:\S++\s++){{0,{CONTEXT_WORDS - 1}}}\S++)\s*+$", 1))
        slot = F.struct(context.alias("context"), piece["hit"].alias("text"), start.alias("start"), end.alias("end"))
        use = piece["hit"].isNotNull() & (F.length(_digits(piece["hit"])) >= MIN_DIGITS) | F.contains(piece["hit"], F.lit("@"))
        after = _last_words(F.concat(before, F.coalesce(piece["hit"], F.lit(""))))
        return F.struct(end.alias("at"), after.alias("before")), slot, F.coalesce(use, F.lit(False))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"))
    return scan(pieces(text, SLOT), begin, "struct<context:string,text:string,start:int,end:int>", step)


def _patterns(context: Column) -> Column:
    """The last word, the last two and so on."""
    words = F.split(context, r"\s+")
    return F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, -n, n), " "))


def score_contexts(occurrences: DataFrame) -> DataFrame:
    """``context``, the ``kind`` of identifier it announces and its ``confidence``, for patterns of high confidence.

    ``occurrences`` has ``context``, ``text`` and the text's ``known`` kind, or null. A pattern's
    confidence is the mean trust in the different texts it precedes, one doubtful text added; a known text is
    trusted fully as its own kind and not at all as another; an unseen one as far as the patterns before it
    are. Patterns of different lengths before a text overlap, so only those of one length add up, and the
    length that says most counts. All patterns are scored in every round, also those without a known text; only the
    last scores decide which have enough trusted texts and confidence.
    """
    pairs = (occurrences.where("context <> ''").groupBy("context", "text").agg(F.max("known").alias("known"))
             .checkpoint())
    sizes = pairs.groupBy("context").agg(F.count("*").alias("n"))
    seeds = (pairs.where("known is not null").groupBy("context", F.col("known").alias("kind"))
             .agg(F.count("*").cast("double").alias("trust"), F.count("*").alias("support")))
    unseen = pairs.where("known is null").select("context", "text")
    support = seeds
    for turn in range(ROUNDS):
        patterns = (support.join(sizes, "context").select(
            "context", "kind", "support", (F.col("trust") / (F.col("n") + 1)).alias("confidence"))
            .where(F.col("confidence") > LENDS_TRUST).checkpoint())
        if turn == ROUNDS - 1 or patterns.isEmpty():
            break
        words = F.size(F.split("context", " "))
        doubt = F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-6)))
        doubts = [F.sum(F.when(words == n, doubt).otherwise(0.0)) for n in range(1, CONTEXT_WORDS + 1)]
        earned = (unseen.join(broadcast_if_small(patterns, F.length("context") * 4 + 100), "context")
                  .groupBy("text", "kind").agg((1 - F.exp(F.least(*doubts))).alias("trust")).checkpoint())
        found = (unseen.join(broadcast_if_small(earned, F.length("text") * 4 + 100), "text").groupBy("context", "kind")
                 .agg(F.sum("trust").alias("trust"), F.count_if(F.col("trust") >= MIN_CONFIDENCE).alias("support")))
        support = seeds.unionByName(found).groupBy("context", "kind").agg(
            F.sum("trust").alias("trust"), F.sum("support").alias("support"))
    return (patterns.where((F.col("support") >= MIN_SEEDS) & (F.col("confidence") >= MIN_CONFIDENCE)).groupBy("context")
            .agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"), F.max("confidence").alias("confidence")))


def _scan(docs: DataFrame) -> DataFrame:
    """Spans of each kind and slots of every row; equal rows share ``text_hash``. Texts are left behind."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id", F.xxhash64(text).alias("text_hash"),
        *(find_spans(text, rule, rank).alias(rule.kind) for rank, rule in enumerate(RULES)), _slots(text).alias("slots"))


def _discovered(found: DataFrame) -> DataFrame:
    """Unseen identifiers by row: ``found_id``, ``found_hash``, their ``context_spans`` and ``context_texts``."""
    slots = found.select("doc_id", "text_hash", F.explode("slots").alias("slot")).select("doc_id", "text_hash", "slot.*")
    slots = slots.withColumn("known", _kind_of(F.col("text")))
    patterns = F.explode(_patterns(F.col("context"))).alias("context")
    scored = score_contexts(slots.select(patterns, "text", "known")).checkpoint()
    span = F.struct("start", F.lit(len(RULES)).alias("rank"), "end", F.concat("kind", F.lit("_context")).alias("kind"))
    row = [F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")]
    return (slots.where("known is null").select(*row, "start", "end", "text", patterns)
            .join(broadcast_if_small(scored, F.length("context") * 4 + 100), "context")
            .groupBy("found_id", "found_hash", "start", "end", "text")
            .agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))
            .groupBy("found_id", "found_hash")
            .agg(F.collect_set(span).alias("context_spans"), F.collect_set("text").alias("context_texts")))


def _same_row() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, an array of spans per kind, and ``context_spans`` that only their context gives away.

    Needs ``doc_id`` and ``text``; other columns are ignored. Null texts count as empty; every row gets its own
    result, also repeated ones and those without an id. Only the spans found are shuffled, never the texts.
    """
    checkpoint_root(docs.sparkSession)
    found = _scan(docs).checkpoint()
    more = _discovered(found)
    return found.join(more, _same_row(), "left").select(
        "doc_id", *(rule.kind for rule in RULES),
        F.coalesce("context_spans", F.array().cast(SPANS)).alias("context_spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced by its kind, such as ``<EMAIL>``.

    Rows and columns are whatever was given; null texts stay null.
    """
    checkpoint_root(docs.sparkSession)
    more = _discovered(_scan(docs).select("doc_id", "text_hash", "slots").checkpoint()).drop("context_spans").checkpoint()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id"), F.col("text").alias("text"),
                       F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("text_hash"))
    rows = rows.join(broadcast_if_small(more, F.length(F.array_join("context_texts", "")) * 4 + 200), _same_row(), "left").select("row", "text", "context_texts")
    hidden = SpanRule("id", SLOT, "", lambda hit: F.array_contains("context_texts", hit))
    rows = rows.withColumn("text", F.when(F.col("context_texts").isNull(), F.col("text")).otherwise(
        mask_spans(F.col("text"), hidden)))
    for rule in RULES:
        rows = rows.withColumn("text", mask_spans(F.col("text"), rule))
    return rows.select(*((F.col("text") if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    kinds = [rule.kind for rule in RULES]
    return found.select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in kinds),
        F.sha2(describe_spans(all_spans(kinds)), 256).alias("base_sha256"),
        describe_spans(all_spans([*kinds, "context_spans"])).alias("spans"))
