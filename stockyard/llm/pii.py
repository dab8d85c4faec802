"""Find personal data in texts: fixed patterns, and identifiers learnt from their contexts.

Four kinds have fixed patterns: email, ip, card and phone. They also seed a bootstrap, as do
long hexadecimal strings, the usual form of keys and access tokens. Every
identifier-like token (six or more characters, a digit among them) is an instance, and the
two words before it are its pattern. The start of the text and other such tokens count as
words that are the same everywhere, so tokens in lists and dense records have patterns too.
Patterns and instances score each other in turn: a
pattern is as good as the instances seen after it, an instance as good as its patterns, and
seeds always count as good. Tokens after patterns that end up with a high score and enough
different seeds are reported as kind ``id``, unless a fixed pattern has matched there. So a
hexadecimal string counts as personal data only where its context is one that such strings share.

Everything runs as DataFrame operations. Texts are read once and whole; later steps see
only the matches. A null text counts as empty; rows without matches stay in the result.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.tables import materialise

# Quantifiers are possessive and starts anchored so that long runs take linear time; the
# matches are those of the plain patterns named beside them.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
TOKEN = r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D0-9]*+[0-9])[^\x20\x09-\x0D]{6,}+"
SECRET = r"(?i)(?<![0-9a-z])[0-9a-f]{32,}+(?![0-9a-z])"
# Stand for the start of a text and for a neighbouring token in patterns.
START, OTHER = "\x02", "\x1a"
CONTEXT = 80    # characters of text looked at before a token, or between two
_BLANKS = " \t\n\x0b\x0c\r"
_LAST_WORDS = r"((?:[^\x20\x09-\x0D]+[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+)[\x20\x09-\x0D]*$"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn test: every second digit from the right doubled."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.cast("int") + 1)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    n = F.length(digits)
    return (F.when(kind == "email", True)
            .when(kind == "ip", match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
            .when(kind == "card", F.when(n.between(14, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", n.between(10, 15)).otherwise(True))


def _matches(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows (row, doc_id), and one row per match with its place: row, kind, start, stop, match, before.

    ``before`` is the text that leads up to a token, with neighbouring tokens replaced.
    Positions are in code points. The text is split at the matches; a match starts after all
    pieces and matches before it.
    """
    patterns = {**PATTERNS, "token": TOKEN}
    text = F.coalesce(F.col("text"), F.lit(""))
    # Each pattern needs a character that most texts lack.
    needs = {"email": text.contains("@"), "phone": text.contains("+")}
    numeric = text.rlike("[0-9]")
    hits = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text.alias("text"), *[
        F.when(needs.get(kind, numeric), F.regexp_extract_all("text", F.lit(p), F.lit(0))).alias(f"m_{kind}") for kind, p in patterns.items()])
    gaps = {k: F.when(F.size(f"m_{k}") > 0, F.transform(F.split("text", p, -1), lambda piece: F.struct(
        F.length(piece).alias("gap"), F.substring(F.rtrim(piece, F.lit(_BLANKS)), -CONTEXT, CONTEXT).alias("before")))) for k, p in patterns.items()}
    found = materialise(hits.select("doc_id", "row", *[
        F.when(F.size(f"m_{k}") > 0, F.zip_with(f"m_{k}", gap, lambda m, g: F.struct(m.alias("match"), g["gap"].alias("gap"), (
            g["before"] if k == "token" else F.lit(None).cast("string")).alias("before")))).alias(k) for k, gap in gaps.items()]), "pii-found")
    by_kind = found.select("row", F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("list")) for k in patterns])).alias("x"))
    each = by_kind.where("x.list is not null").select("row", "x.kind", F.posexplode("x.list").alias("i", "m")).where("m.match is not null")
    in_order = Window.partitionBy("row", "kind").orderBy("i")
    so_far = F.sum(F.col("m.gap") + F.length("m.match")).over(in_order)
    # A piece that fills its space is not preceded by what stands before the piece.
    lead = F.when(F.length("m.before") == CONTEXT, "").when(F.col("i") == 0, f"{START} ").otherwise(f" {OTHER} ")
    each = each.withColumn("stop", so_far).withColumn("piece", F.concat(lead, "m.before"))
    before = F.when(F.length("m.before") == CONTEXT, F.col("piece")).otherwise(F.concat(F.coalesce(F.lag("piece").over(in_order), F.lit("")), "piece"))
    placed = each.withColumn("before", before).select("row", "kind", (F.col("stop") - F.length("m.match")).alias("start"), "stop", "m.match", "before")
    return found.select("row", "doc_id"), materialise(placed.where(_valid(F.col("kind"), F.col("match"))), "pii-matches")


def score_patterns(edges: DataFrame, rounds: int = 3) -> DataFrame:
    """Score contexts on a graph of ``edges`` (pattern, value, n, seed).

    Returns pattern, score (0 to 1) and seeds, the number of different seed values.
    """
    state = edges.withColumn("score", F.col("seed").cast("double"))
    for i in range(rounds):
        # One unit of doubt keeps rare patterns from being trusted.
        patterns = materialise(state.groupBy("pattern").agg((F.sum(F.col("n") * F.col("score")) / (F.sum("n") + 1)).alias("pattern_score"),
                                                            F.sum(F.col("seed").cast("int")).alias("seeds")), "pii-patterns")
        if i == rounds - 1:
            break
        scored = edges.join(patterns, "pattern")
        values = materialise(scored.groupBy("value").agg((F.sum(F.col("n") * F.col("pattern_score")) / F.sum("n")).alias("value_score")), "pii-values")
        state = materialise(edges.join(values, "value").withColumn("score", F.when(F.col("seed"), 1.0).otherwise(F.col("value_score"))), "pii-edges")
    return patterns.withColumnRenamed("pattern_score", "score")


def find_personal_data(docs: DataFrame, min_score: float = 0.8, min_seeds: int = 5, rounds: int = 3) -> DataFrame:
    """Spans of personal data in each of ``docs`` (doc_id, text).

    Returns one row per input row: doc_id, ``base`` (matches of the fixed patterns) and
    ``spans`` (these and the learnt identifiers), arrays of (start, order, stop, kind) in
    order of start and kind. ``stop`` is exclusive.
    """
    rows, matches = _matches(docs)
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    base = matches.where("kind != 'token'").withColumn("order", order.cast("int"))
    # Mark tokens that touch a match of a fixed pattern: of all matches up to the token's end,
    # the furthest stop lies behind its start. Matches at the same place come first.
    line = F.when(F.col("kind") == "token", F.col("stop") - 1).otherwise(F.col("start"))
    reach = F.max(F.when(F.col("kind") != "token", F.col("stop"))).over(Window.partitionBy("row").orderBy("line"))
    tokens = matches.withColumn("line", line).withColumn("reach", reach).where("kind = 'token'").select(
        "row", "start", "stop", F.coalesce(F.col("reach") > F.col("start"), F.lit(False)).alias("matched"), F.col("match").rlike(SECRET).alias("secret"),
        F.lower("match").alias("value"), F.lower(F.regexp_extract("before", _LAST_WORDS, 1)).alias("pattern"))
    tokens = materialise(tokens, "pii-tokens")
    edges = materialise(tokens.groupBy("pattern", "value").agg(F.count("*").alias("n"), F.max(F.col("matched") | F.col("secret")).alias("seed")), "pii-graph")
    trusted = materialise(score_patterns(edges, rounds).where((F.col("score") >= min_score) & (F.col("seeds") >= min_seeds)).select("pattern"), "pii-trusted")
    learnt = tokens.where("not matched").join(trusted, "pattern").select("row", F.lit("id").alias("kind"), "start", "stop", F.lit(len(KINDS) + 1).alias("order"))
    spans = base.select("row", "kind", "start", "stop", "order").unionByName(learnt)
    span = F.struct("start", "order", "stop", "kind")
    per_row = materialise(spans.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans")), "pii-spans")
    none = F.expr("cast(array() as array<struct<start:bigint,order:int,stop:bigint,kind:string>>)")
    spans = F.coalesce(F.col("spans").cast("array<struct<start:bigint,order:int,stop:bigint,kind:string>>"), none)
    return rows.join(per_row, "row", "left").select("doc_id", F.filter(spans, lambda s: s["kind"] != "id").alias("base"), spans.alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:stop``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
