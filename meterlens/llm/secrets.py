"""Secret scans: wide candidate search, then a random forest that removes false alarms.

A candidate is any value given to a credential's name, the password in a URL, or a run of
12 or more key-like characters with a digit in it.  The first two are secrets.  The forest
judges the others by their length, their changes between kinds of characters, how much of them
the corpus's common words cover, their path and address marks, and the words around them.  It is
trained on labelled findings: a caller's own, or the clear cases that ``rule_labels``
finds in the corpus, from which it learns to decide the unclear ones.  Half of them are
learned without the words before them, so that a secret in plain text is known by its form.

Everything runs as DataFrame functions and Spark's own forest.  Defined results: null and
empty texts have no findings; a value that a text repeats is a finding at each place, judged by
the words around it there; bare ``null``, ``none``, ``true`` and ``false`` are no values;
documents whose rows repeat are reported once for each row.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.llm.columns import unused

RUN = r"A-Za-z0-9+/_.@:\-"
NAME = r"(?i:token|secret(?:[_ -]?key)?|passw(?:or)?d|passphrase|pwd|(?:api|access|private)[_ -]?key|credentials?|auth)"
# What stands before a value that is given to a credential's name, but for a quote.
GIVEN = rf"{NAME}[\"']?[ \t]{{0,8}}[:=]{{1,2}}>?[ \t]{{0,8}}"
LOGIN = r"://[^\s/:@\"']{0,64}:"
CANDIDATE = "|".join((
    r"(?<=[\s\"':=>])(?<=[:=>][ \t]{0,8}[\"']?)(?:" + "|".join((
        rf"(?<={GIVEN}\")(?:[^\"\\\n]++|\\.){{1,200}}+(?=\")",
        rf"(?<={GIVEN}')(?:[^'\\\n]++|\\.){{1,200}}+(?=')",
        # Without quotes a value ends before the next parameter of an address and before closing marks.
        rf"(?<={GIVEN}[\"']?)(?![:=]|(?:null|none|true|false)(?![^\s,;)}}\]]))"
        r"[^\s\"'&]+(?:&(?!\w+=)[^\s\"'&]*){0,50}(?<![,;.)}\]])",
    )) + ")",
    rf"(?<=:)(?<={LOGIN})[^\s/\"']+(?=@)",
    rf"(?<![{RUN}])(?=[A-Za-z+/_.@:\-]*+\d)(?=[{RUN}]{{12}})(?![{RUN}]*?(?:{LOGIN}[^\s/\"']+@|{NAME}:[^\s/]))[{RUN}]{{12,}}+={{0,2}}",
))
# Keys that their own form gives away, as the services that issue them document it.
KEY_FORMATS = (
    r"A(?:KIA|SIA)[A-Z0-9]{16}",  # AWS
    r"gh[oprsu]_[A-Za-z0-9]{36}", r"github_pat_\w{22,}",  # GitHub
    r"glpat-[\w\-]{20}",  # GitLab
    r"xox[abeprs]-[A-Za-z0-9\-]{10,}",  # Slack
    r"[rs]k_(?:live|test)_[A-Za-z0-9]{16,}",  # Stripe
    r"AIza[\w\-]{35}",  # Google
    r"npm_[A-Za-z0-9]{36}", r"pypi-[\w\-]{16,}",  # package registries
    r"SG\.[\w\-]{16,}\.[\w\-]{16,}",  # SendGrid
    r"dop_v1_[0-9a-f]{64}",  # DigitalOcean
    r"sk-[\w\-]{20,}",  # language model services
    r"eyJ[\w\-]{8,}\.eyJ[\w\-]{8,}\.[\w\-]{8,}",  # JSON web tokens
)
KNOWN_KEY = rf"(?<![A-Za-z0-9])(?:{'|'.join(KEY_FORMATS)})(?![A-Za-z0-9])"
UUID = r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}[.,:]?$"
FILE_NAME = r"^[\w\-]+(?:\.[\w\-]+)*\.(?:[a-z]{1,4}|[a-z]{2}\d)[.:]?$"
# A digest in hexadecimal is harmless after a word that says what it is the digest of.
HEX = r"^[0-9a-f]{12,128}[.:]?$"
DIGEST_NAME = r"(?i)(?:commit|revision|checksum|digest|hash|sha-?\d*|md5|blob|tree)\W{1,4}$"
# The corpus's most frequent words are the dictionary that values are compared with.
WORDS = 2_000
WORD = r"[A-Z]?[a-z]+|[A-Z]+"
CREDENTIAL = r"(?i)(token|secret|passw(or)?d|passwd|pwd|api[_ -]?key|access[_ -]?key|private[_ -]?key|credential|auth)"
FEATURES = ("length", "changes", "letters", "capitals", "variety", "covered", "marks", "named", "assigned", "quoted")
# Labelled findings that the forest is trained on, at most.
SAMPLE_ROWS = 20_000


def cut(text: Column) -> Column:
    """A text cut at its candidates: an array of ``plain`` text and the candidate ``value`` after it, null at the end."""
    values = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    return F.zip_with(F.split(text, CANDIDATE), values, lambda plain, value: F.struct(plain.alias("plain"), value.alias("value")))


def find(docs: DataFrame) -> DataFrame:
    """Candidates of every text: doc_id, number (from 0), start (from 1), value, before and after (the text around it)."""
    def placed(done: Column, piece: Column) -> Column:
        start = done["next"] + F.length(piece["plain"])
        found = F.struct(F.size(done["found"]).alias("number"), start.alias("start"), piece["value"].alias("value"))
        return F.struct(
            (start + F.coalesce(F.length(piece["value"]), F.lit(0))).alias("next"),
            F.when(piece["value"].isNull(), done["found"]).otherwise(F.array_append(done["found"], found)).alias("found"))

    none = F.struct(F.lit(1).alias("next"), F.array().cast("array<struct<number:int,start:int,value:string>>").alias("found"))
    at = F.aggregate(cut(F.col("text")), none, placed, lambda done: done["found"])
    around = F.transform(at, lambda c: F.struct(
        c["number"].alias("number"), c["start"].alias("start"), c["value"].alias("value"),
        F.substr("text", F.greatest(F.lit(1), c["start"] - 80), F.least(F.lit(80), c["start"] - 1)).alias("before"),
        F.substr("text", c["start"] + F.length(c["value"]), F.lit(12)).alias("after")))
    return docs.select("doc_id", F.inline(around))


def common_words(docs: DataFrame, count: int = WORDS) -> list[str]:
    """The ``count`` most frequent words of four letters or more in all texts, in lower case; ties by letters."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<![^\s(\"'])[a-z]{4,20}(?![^\s.,;:!?)\"'])"), F.lit(0))).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(count)
    return [row.word for row in top.collect()]


def described(findings: DataFrame, words: list[str]) -> DataFrame:
    """Add the columns of ``FEATURES``, computed from value, before and after; ``words`` is the dictionary."""
    value, size = F.col("value"), F.length("value")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    parts = F.filter(F.regexp_extract_all(value, F.lit(WORD), F.lit(0)), lambda part: F.lower(part).isin(words))
    named = F.regexp_count(F.right("before", F.lit(24)), F.lit(CREDENTIAL)) > 0
    columns = {
        "length": size,
        "changes": count(r"(?<=\d)\D|(?<=\D)\d|(?<=[a-z])[A-Z]"),
        "letters": count("[A-Za-z]"),
        "capitals": count("[A-Z]"),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / size,
        "covered": F.length(F.array_join(parts, "")) / size,
        "marks": count(r"[/.:@]"),
        "named": named,
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$"),
        "quoted": F.col("before").rlike(r"[\"']$"),
    }
    return findings.withColumns({name: column.cast("double") for name, column in columns.items()})


def rule_labels(findings: DataFrame) -> DataFrame:
    """Add ``label`` where a finding is clear: 1 for a secret, 0 for a false alarm, else null.

    Clear secrets are keys in a well-known format, wherever they stand, values given to a
    credential's name and passwords in URLs.  Clear false alarms are numbers, dates, UUIDs, file
    names, digests that are called so, and network and mail addresses and paths, unless a part of
    them is long enough for a key.
    """
    value = F.col("value")
    given = F.col("before").rlike(GIVEN + r"[\"']?$") | (F.col("before").rlike(LOGIN + "$") & F.col("after").startswith("@"))
    secret = value.rlike(KNOWN_KEY) | given
    long_part = value.rlike(r"(?=[A-Za-z]*\d)[A-Za-z0-9]{20}")
    address = value.rlike(r"^[\w.+\-]+@[\w\-]+\.[\w.\-]+:?$|^\w+:/|/.*/") & ~long_part
    digest = value.rlike(HEX) & F.col("before").rlike(DIGEST_NAME)
    harmless = value.rlike(r"^[\d.:/+\-]+$") | value.rlike(UUID) | (value.rlike(FILE_NAME) & ~long_part) | digest | address
    return findings.withColumn("label", F.when(secret, 1.0).when(harmless, 0.0))


def train(findings: DataFrame, words: list[str], rows: int = SAMPLE_ROWS, seed: int = 0) -> RandomForestClassificationModel | None:
    """Fit the forest on at most ``rows`` findings of each label, drawn by a hash of their value.

    Half of the values are taken without the text before them.  None if the findings don't hold
    both labels.
    """
    labelled = findings.where("label is not null").select("value", "before", "after", "label")
    drawn = [labelled.where(F.col("label") == label).orderBy(F.xxhash64(F.lit(seed), "value", "before"), "after").limit(rows) for label in (0.0, 1.0)]
    bare = F.when(F.xxhash64("value", F.lit(seed)) % 2 == 0, F.col("before")).otherwise("")
    sample = described(drawn[0].union(drawn[1]).withColumn("before", bare), words).select("label", *FEATURES).checkpoint()
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=seed, featuresCol="_features")
    return forest.fit(VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(sample))


def judged(findings: DataFrame, forest: RandomForestClassificationModel | None, words: list[str]) -> DataFrame:
    """Add ``score``: 1 and 0 for clear cases, else the share of the forest that takes a finding for a secret.

    Without a forest only clear secrets count: they score 1, and all others 0.
    """
    if forest is None:
        return rule_labels(findings).withColumn("score", F.coalesce("label", F.lit(0.0))).drop("label")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(described(findings, words))
    scored = rule_labels(forest.transform(vectors))
    return scored.select(*findings.columns, F.coalesce("label", vector_to_array("probability")[1]).alias("score"))


def scan(docs: DataFrame) -> DataFrame:
    """Findings of every text with their score; the forest learns from the clear cases among them."""
    found, words = find(docs).checkpoint(), common_words(docs)
    return judged(found, train(rule_labels(found), words), words)


def redact(docs: DataFrame, least: float = 0.5, mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret; all other text and columns stay as they are."""
    # Rows without an id, or with the id of another text, are told apart by their text.
    key = F.concat_ws(" ", "doc_id", F.sha2("text", 256))
    owner, numbers = unused(docs, "_key"), unused(docs, "_numbers")
    secrets = scan(docs.select(key.alias("doc_id"), "text")).where(F.col("score") >= least)
    secrets = secrets.groupBy(F.col("doc_id").alias(owner)).agg(F.collect_set("number").alias(numbers))
    kept = lambda piece, number: F.concat(piece["plain"], F.when(F.array_contains(numbers, number), mark).otherwise(F.coalesce(piece["value"], F.lit(""))))
    clean = F.when(F.col(numbers).isNull(), F.col("text")).otherwise(F.array_join(F.transform(cut(F.col("text")), kept), ""))
    return docs.join(secrets, key == F.col(owner), "left").withColumn("text", clean).select(*docs.columns)


def reported(findings: DataFrame) -> DataFrame:
    """Findings without the secrets themselves: where each lies, a digest to compare it by, and the verdict."""
    digest: Column = F.sha2("value", 256)
    return findings.select("doc_id", "start", F.length("value").alias("length"), digest.alias("value_sha256"), "score", (F.col("score") >= 0.5).alias("is_secret"))
