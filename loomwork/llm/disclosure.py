"""Personal data: pattern spans, and words that give a removed entity away.

Emails, IP addresses, card numbers and phone numbers are found by pattern. Removing them is not enough when another
word stands for the same person or machine. For each word in the documents that mention an entity, the corpus tells how
likely a document with that word also has the entity; words above the threshold are removed from these documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "term")
# Each pattern may start right after the last match or where no earlier character could belong to the match. That finds
# what a plain search finds, without trying every start inside a long run.
_MAIL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": ("@", rf"(?:\G|(?<![{_MAIL}]))[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (".", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("", r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9])++"),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
WORD = r"\p{L}+"


def luhn(digits: Column) -> Column:
    """True if the last digit checks the others."""
    number = F.transform(F.split(F.reverse(digits), ""), lambda d: F.try_to_number(d, F.lit("9")).cast("int"))
    doubled = F.transform(number, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        short = F.transform(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", ""))
        return F.forall(short, lambda part: (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255")))
    if kind == "card":
        return F.length(digits).between(16, 19) & luhn(digits)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def pattern_spans(text: Column, kind: str) -> Column:
    """Spans (kind, start, end, value) of one kind, from left to right, in characters, the end not included."""
    sign, pattern = PATTERNS[kind]
    found = [F.regexp_extract_all(text, F.lit(rf"(?s)\G(.*?)({pattern})"), F.lit(k)) for k in (1, 2)]
    empty = F.expr("cast(array() as array<struct<kind:int,start:int,end:int,value:string>>)")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        at = done["at"] + F.length(pair["gap"])
        end = at + F.length(pair["hit"])
        span = F.struct(F.lit(KINDS.index(kind)).alias("kind"), at.alias("start"), end.alias("end"), pair["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(F.arrays_zip(found[0].alias("gap"), found[1].alias("hit")), start, step, lambda done: done["spans"])
    likely = F.contains(text, F.lit(sign)) if sign else text.rlike("[0-9][0-9 -]{14}")
    return F.when(likely, F.filter(spans, lambda s: is_valid(kind, s["value"]))).otherwise(empty)


def word_hashes(text: Column) -> Column:
    """Hashes of a text's different words of three letters or more."""
    words = F.filter(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)), lambda w: F.length(w) > 2)
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def revealing_words(mentions: DataFrame, marked: DataFrame, texts: DataFrame, contexts: int, chance: float) -> DataFrame:
    """Words that give an entity away: entity, hash (of the word).

    `mentions` has row, entity and around (the text beside the mention), `marked` the rows' texts, and `texts` every
    different text of the corpus. A word counts if at least the share `chance` of the texts with the word have the entity,
    anywhere in them, and if they mention it in at least `contexts` different surroundings, so copies of one text prove
    nothing. Several mentions in one text count as one, except for words that stand beside them.
    """
    mentions = mentions.withColumn("context", F.xxhash64("around"))
    # No word can have more surroundings than its entity has, so most entities are settled here.
    known = mentions.groupBy("entity").agg(F.count_distinct("context").alias("contexts"), F.count_distinct("row").alias("rows"))
    mentions = mentions.join(known.where(F.col("contexts") >= contexts).drop("contexts"), "entity").checkpoint()
    if mentions.isEmpty():
        return mentions.select("entity", F.lit(0).cast("long").alias("hash"))
    spread = texts.select(F.explode(word_hashes(F.col("text"))).alias("hash")).groupBy("hash").agg(F.count("*").alias("documents"))
    # Nor can a word be in more of an entity's texts than there are, which leaves out the common words.
    most = mentions.agg(F.max("rows")).first()[0]
    rare = spread.where(F.col("documents") * chance <= most).checkpoint()
    whole = mentions.groupBy("row", "entity", "rows").agg(F.min("context").alias("context"))
    words = marked.join(mentions.select("row").distinct(), "row", "left_semi").select("row", F.explode(word_hashes(F.col("text"))).alias("hash"))
    whole = words.join(rare, "hash").join(whole, "row")
    near = mentions.select("row", "entity", "rows", "context", F.explode(word_hashes(F.col("around"))).alias("hash")).join(rare, "hash")
    both = whole.unionByName(near).where(F.col("rows") >= chance * F.col("documents")).groupBy("entity", "hash", "documents")
    both = both.agg(F.count_distinct("context").alias("contexts"), F.count_distinct("row").alias("both"))
    return both.where((F.col("contexts") >= contexts) & (F.col("both") >= chance * F.col("documents"))).select("entity", "hash")


def find_private(docs: DataFrame, contexts: int = 3, chance: float = 0.5, reach: int = 60) -> DataFrame:
    """Find personal data in every text of `docs` (doc_id, text; other columns are ignored).

    Returns one row per input row: doc_id, text, base (spans found by pattern, by kind and start) and terms (spans of
    words that reveal one of the document's entities). Spans have kind (a position in KINDS), start, end and value.
    `reach` is how many characters on either side of a mention tell its surroundings from others. A null text counts as empty;
    repeated rows are judged alike.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    texts = rows.select(F.xxhash64("text").alias("row"), "text").dropDuplicates(["row"])
    rows = rows.select("*", F.explode(F.array(F.concat(*(pattern_spans(F.col("text"), k) for k in PATTERNS)))).alias("base"))
    marked = rows.where(F.size("base") > 0).withColumn("row", F.xxhash64("text")).dropDuplicates(["row"]).select("row", "text", "base").checkpoint()
    mentions = marked.select("row", "text", F.explode("base").alias("m"))
    before = F.expr(f"substring(text, greatest(1, m.start - {reach} + 1), least({reach}, m.start))")
    around = F.concat(before, F.lit(" "), F.expr(f"substring(text, m.end + 1, {reach})"))
    mentions = mentions.select("row", F.lower("m.value").alias("entity"), around.alias("around"))
    telling = revealing_words(mentions, marked, texts, contexts, chance)
    listed = mentions.select("row", "entity").distinct().join(telling, "entity").select("row", "hash").distinct()
    # Words and the gaps before them, with running lengths, give each word's place in its text.
    pieces = marked.join(listed.select("row").distinct(), "row", "left_semi")
    parts = [F.regexp_extract_all("text", F.lit(rf"(?s)\G(.*?)({WORD})"), F.lit(k)) for k in (1, 2)]
    pieces = pieces.select("row", "base", F.posexplode(F.arrays_zip(parts[0].alias("gap"), parts[1].alias("value"))).alias("i", "p"))
    end = F.sum(F.length("p.gap") + F.length("p.value")).over(Window.partitionBy("row").orderBy("i")).cast("int")
    pieces = pieces.select("row", "base", "p.value", end.alias("end")).withColumn("start", F.col("end") - F.length("value"))
    pieces = pieces.withColumn("hash", F.xxhash64(F.lower("value"))).join(listed, ["row", "hash"])
    pieces = pieces.where(~F.exists("base", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start"))))
    terms = pieces.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(F.lit(KINDS.index("term")).alias("kind"), "start", "end", "value"))).alias("terms"))
    rows = rows.withColumn("row", F.when(F.size("base") > 0, F.xxhash64("text"))).join(terms, "row", "left")
    return rows.select("doc_id", "text", "base", F.coalesce("terms", F.filter("base", lambda s: F.lit(False))).alias("terms"))


def sanitise(found: DataFrame) -> DataFrame:
    """Replace the spans of `find_private` by their kind, such as <EMAIL>: doc_id, text. Overlapping spans become one."""
    names = F.array(*(F.lit(f"<{k.upper()}>") for k in KINDS))
    spans = F.array_sort(F.concat("base", "terms"), lambda x, y: F.coalesce(F.nullif(F.signum(x["start"] - y["start"]), F.lit(0.0)), F.signum(y["end"] - x["end"])).cast("int"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, span: Column) -> Column:
        kept = F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"]), F.element_at(names, span["kind"] + 1))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(span["start"] >= done["at"], kept).otherwise(done["text"]).alias("text"))

    clean = F.aggregate(spans, start, step, lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return found.select("doc_id", F.when(F.size("base") + F.size("terms") > 0, clean).otherwise(F.col("text")).alias("text"))


def span_report(found: DataFrame) -> DataFrame:
    """Counts per kind and the spans as text, `kind:start:end` joined by commas, for every row of `find_private`."""
    def listing(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(4)]
    return found.select("doc_id", *counts, F.sha2(listing(F.col("base")), 256).alias("base_sha256"), listing(F.concat("base", "terms")).alias("spans"))
