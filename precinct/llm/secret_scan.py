"""Secrets in documents: candidate strings, and a random forest that removes false positives.

Candidates are long runs of letters, digits and a few signs that hold a digit, many capitals or mixed case, or
that are assigned to the name of a credential. What
tells a credential from a phone number, an address or a version is how it is built
and where it stands: its length, how often its characters change class, how much of
it dictionary words cover, the path before it in the same word and the words
before it. The forest learns this from labelled findings. Everything runs as
DataFrame expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct.session import checkpoint_root

_RUN = "[A-Za-z0-9+/_-]"
_BUILT = "[0-9]|[A-Z]{16}"
_MIXED = "[a-z][A-Z]"
_HINT = r"(?i)passw|pwd|secret|token|api.?key|auth|cred|bearer|private"
# The name of a credential and what assigns a value to it, at the end of the text before the value.
_ASSIGNED = (r"(?i)(?:(?:passw(?:or)?d|passphrase|pwd|secret|token|api[_-]?key|auth|credentials?|private[_-]?key)"
             r"(?:[_-]?key|[_.-][a-z0-9]{1,20}){0,3}[\"'\])]*\s*(?:=>|[:=])|bearer)\s*[\"'(\[]*$")
FEATURES = ["size", "changes", "digits", "capitals", "variety", "dictionary", "path_size", "path_hint", "hint", "assigned", "marks"]


def find_candidates(docs: DataFrame, least: int = 12) -> DataFrame:
    """Strings that may be secrets, with their surroundings.

    Takes ``docs(doc_id, text)``; other columns are ignored. Returns a row for each
    candidate of at least ``least`` characters, of which a word may hold many:
    ``doc_id``, ``word`` (its number from 0), ``run`` (the candidate's number among the
    word's long runs), ``value``, ``path`` (the word up to the value, from the long run
    before it on) and ``before`` (the ends of the two words before). Null and empty
    texts have none.
    """
    words = docs.select("doc_id", F.split("text", r"[ \t\n\x0B\f\r]+").alias("words"))
    found = F.expr(rf"""transform(
        filter(transform(words, (w, i) -> if(w RLIKE '{_RUN}{{{least}}}' AND (w RLIKE '{_BUILT}|{_MIXED}' OR
            concat_ws(' ', if(i > 1, right(words[i - 2], 100), ''), if(i > 0, right(words[i - 1], 100), ''), w) RLIKE '{_HINT}'), i, NULL)),
            i -> i IS NOT NULL),
        i -> named_struct('word', i, 'full', words[i],
                          'before', concat_ws(' ', if(i > 1, right(words[i - 2], 100), ''), if(i > 0, right(words[i - 1], 100), ''))))""")
    rows = words.select("doc_id", F.explode(found).alias("x")).select("doc_id", "x.*")
    # Each match goes on where the last one ended. A path reaches back to one run only, so that long words stay linear.
    part = lambda group: F.regexp_extract_all("full", F.lit(rf"(?s)\G(.*?)({_RUN}{{{least},}}+)"), F.lit(group))
    rows = rows.select("doc_id", "word", "before", part(1).alias("gaps"), part(2).alias("runs"))
    runs = F.arrays_zip(F.concat(F.array(F.lit("")), "runs").alias("last"), F.col("gaps").alias("gap"), F.col("runs").alias("value"))
    return (rows.select("doc_id", "word", "before", F.posexplode(runs).alias("run", "x"))
            .select("doc_id", "word", "run", "x.value", F.concat("x.last", "x.gap").alias("path"), "before")
            .where(F.col("value").isNotNull() & (F.col("value").rlike(f"{_BUILT}|{_MIXED}") | _assigned())))


def _assigned() -> Column:
    return F.concat_ws(" ", "before", "path").rlike(_ASSIGNED)


def common_words(docs: DataFrame, most: int = 300) -> list[str]:
    """The ``most`` frequent words of three to twelve ASCII letters in all documents."""
    words = docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where("length(word) BETWEEN 3 AND 12")
    return [r.word for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most).collect()]


def describe(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the forest's features to candidates."""
    size = F.length("value")
    without = lambda pattern: F.length(F.regexp_replace("value", pattern, ""))
    words = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"
    flag = lambda column, pattern: F.coalesce(F.col(column).rlike(pattern), F.lit(False)).cast("double")
    return candidates.withColumns({
        "size": size.cast("double"),
        "changes": F.length(F.regexp_replace("value", "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+", "x")) / size,
        "digits": 1 - without("[0-9]") / size,
        "capitals": 1 - without("[A-Z]") / size,
        "variety": F.size(F.array_distinct(F.split("value", ""))) / size,
        "dictionary": 1 - F.length(F.regexp_replace(F.lower("value"), words, "")) / size,
        "path_size": F.length("path").cast("double"),
        "path_hint": flag("path", _HINT),
        "hint": flag("before", _HINT),
        "assigned": _assigned().cast("double"),
        "marks": flag("path", "[@/:.]"),
    })


def seed_labels(candidates: DataFrame) -> DataFrame:
    """Label findings by strict formats where no reviewed ones exist.

    Known key prefixes with the right length, random-looking values right after the
    name of a credential, and letters assigned to such a name are secrets; everything
    else is a false positive.
    """
    known = F.col("value").rlike("^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abpr]-[A-Za-z0-9-]{20,}$")
    near = F.col("value").rlike(_BUILT) & (F.col("path").rlike(_HINT) | F.col("before").rlike(_HINT))
    named = (near | _assigned()) & F.col("value").rlike("^[A-Za-z0-9+/_-]{16,}$")
    return candidates.withColumn("label", (known | named).cast("double"))


def fit_forest(findings: DataFrame, most: int = 20_000) -> RandomForestClassificationModel | None:
    """Fit the forest to described findings with a ``label`` of 1 (secret) or 0.

    At most half of ``most`` findings of each label are drawn, by a hash, so that rare
    secrets are not lost among many numbers.
    """
    order = F.xxhash64("value", "doc_id", "word", "run"), "doc_id", "word", "run"
    drawn = [findings.where(F.col("label") == label).orderBy(*order).limit(most // 2) for label in (0, 1)]
    rows = drawn[0].unionByName(drawn[1]).select(*FEATURES, "label").checkpoint()
    if rows.select("label").distinct().count() < 2:
        return None
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    # The copy leaves out the training summary, which holds the session and could not be sent to tasks.
    return RandomForestClassifier(numTrees=30, maxDepth=7, seed=3, featureSubsetStrategy="onethird").fit(table).copy()


def judge(described: DataFrame, model: RandomForestClassificationModel | None) -> DataFrame:
    """Add each finding's ``chance`` of being a secret; without a model, findings keep their label."""
    if model is None:
        return described.withColumn("chance", F.coalesce("label", F.lit(0.0)))
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(described)
    return model.transform(table).withColumn("chance", vector_to_array("probability")[1])


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Candidates of all documents with their chance of being a secret.

    ``labelled`` holds reviewed findings as ``find_candidates`` returns them, with a
    ``label``; without it, findings are labelled by strict formats. Returns
    ``doc_id``, ``word``, ``run``, ``value``, ``path`` and ``chance``.
    """
    checkpoint_root(docs.sparkSession)
    dictionary = common_words(docs)
    found = seed_labels(describe(find_candidates(docs), dictionary)).checkpoint()
    model = fit_forest(describe(labelled, dictionary) if labelled is not None else found)
    return judge(found, model).select("doc_id", "word", "run", "value", "path", "chance")


def redact(docs: DataFrame, secrets: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each value in ``secrets(doc_id, value)`` replaced by ``mark`` in its document's text."""
    own = (secrets.groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set("value").alias("_values"))
           .checkpoint())
    longest_first = F.array_sort("_values", lambda a, b: F.length(b) - F.length(a))  # one value may hold another
    text = F.aggregate(longest_first, F.col("text"), lambda text, value: F.replace(text, value, F.lit(mark)))
    return (docs.join(own, F.col("doc_id") == F.col("_of"), "left")
            .withColumn("text", F.when(F.col("_values").isNull(), F.col("text")).otherwise(text)).select(*docs.columns))


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Every candidate in every document, judged; values are given as digests."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "word", "run", F.sha2("value", 256).alias("value_sha256"), F.length("value").alias("size"),
                        "chance", (F.col("chance") >= 0.5).alias("is_secret"))
