"""Train/test splits and the categorical Naive Bayes jobs over the clustered export.

The classifier predicts an incident's category from its weekday (as written),
month, hour and area. Rows need a valid date and hour. Odd ISO weeks train and
even ISO weeks test; the full job also moves a seeded 40% of even-week rows
into training. Fitting is one aggregation over the training rows; scoring
joins the test rows to the small per-feature tables without shuffling them.

Models and measures depend only on how many rows share a split, a category and
feature values. Jobs that return measures count these combinations in one scan of
the input and derive everything else from the counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.functions.draws import uniform_draw
from precinct.functions.parsing import iso_week_year
from precinct.operators import evaluation, features as feat, multinomial as mn, naive_bayes as nb
from precinct.operators.counts import joint_counts
from precinct.plans.sql_parts import DATE, HOUR
from precinct.schemas import CLUSTERED_INCIDENTS
from precinct.sources.tables import read_clustered
from precinct.session import scratch_path, stored
from precinct.sources.writers import read_headerless_csv, write_headerless_csv

ROW_VALUES = [f.name for f in CLUSTERED_INCIDENTS.fields]
SEED = 2300


def nb_features() -> dict[str, Column]:
    """The classifier's features, from a row with ``time_features`` applied."""
    return {"weekday": F.col("day_of_week"), "month": F.col("month"),
            "hour": F.col("hour"), "cluster": F.col("cluster")}


def classifier_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.classifier_rows(read_clustered(spark, data_dir))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday, month, hour and area of every clustered incident row."""
    df = feat.time_features(read_clustered(spark, data_dir))
    return df.select("incident_id", "category", "day_of_week", "incident_date", "month", "hour",
                     "cluster")


TIME_FEATURES_SQL = f"""
SELECT incident_id, category, day_of_week, d AS incident_date, CAST(month(d) AS INTEGER) AS month,
       {HOUR} AS hour, cluster
FROM (SELECT *, {DATE} AS d FROM clustered_incidents)
"""


def week_parity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO week and 'train'/'test' by week parity for every clustered incident row."""
    df = feat.week_parity_split(feat.time_features(read_clustered(spark, data_dir)))
    return df.select("incident_id", "incident_date", F.col("iso_week").cast("int"), "split")


WEEK_PARITY_SPLIT_SQL = f"""
SELECT incident_id, d AS incident_date, CAST(week(d) AS INTEGER) AS iso_week,
       CASE WHEN week(d) % 2 = 1 THEN 'train' WHEN d IS NOT NULL THEN 'test' END AS split
FROM (SELECT *, {DATE} AS d FROM clustered_incidents)
"""


def _dated(spark: SparkSession, data_dir: str) -> DataFrame:
    df = feat.week_parity_split(feat.time_features(read_clustered(spark, data_dir)))
    return df.filter(F.col("incident_date").isNotNull())


def random_split(spark: SparkSession, data_dir: str, weights=(0.4, 0.6), seed: int = SEED) -> DataFrame:
    """Seeded 40/60 split ('a'/'b') of the even-week rows, fixed by each row's values."""
    even = _dated(spark, data_dir).filter(F.col("split") == feat.TEST)
    out = feat.random_split(even, weights, seed, value_cols=ROW_VALUES)
    return out.select("incident_id", "part")


def top_up_training(spark: SparkSession, data_dir: str, fraction: float = 0.4,
                    seed: int = SEED) -> DataFrame:
    """Odd weeks train, plus a seeded ``fraction`` of even-week rows; the rest test."""
    out = feat.top_up_training(_dated(spark, data_dir), fraction, seed, value_cols=ROW_VALUES)
    return out.select("incident_id", F.col("iso_week").cast("int"), "split")


def category_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsmoothed class prior over the odd-week rows with a valid date."""
    from precinct.operators.counts import priors
    train = _dated(spark, data_dir).filter(F.col("split") == feat.TRAIN)
    return priors(train, F.col("category"), "category")


CATEGORY_PRIORS_SQL = f"""
WITH t AS (SELECT category FROM (SELECT *, {DATE} AS d FROM clustered_incidents)
           WHERE d IS NOT NULL AND week(d) % 2 = 1)
SELECT category, count(*) AS n, count(*) / (SELECT count(*) FROM t) AS prior
FROM t WHERE category IS NOT NULL GROUP BY category
"""


def _train_test(spark: SparkSession, data_dir: str):
    rows = classifier_input(spark, data_dir)
    return rows.filter(F.col("split") == feat.TRAIN), rows.filter(F.col("split") == feat.TEST)


def contingency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows counted by category against each feature value."""
    train, _ = _train_test(spark, data_dir)
    return nb.contingency_counts(train, nb_features())


# The classifier rows in DuckDB: valid date and hour, features as text.
_NB_ROWS = f"""
nb_rows AS (
  SELECT row_number() OVER () AS rid, incident_id, category, d, day_of_week AS weekday,
         CAST(month(d) AS VARCHAR) AS month, CAST(h AS VARCHAR) AS hour,
         CAST(cluster AS VARCHAR) AS cluster, week(d) % 2 = 1 AS is_train
  FROM (SELECT *, {DATE} AS d, {HOUR} AS h FROM clustered_incidents)
  WHERE d IS NOT NULL AND h IS NOT NULL)"""

CONTINGENCY_COUNTS_SQL = f"""
WITH {_NB_ROWS}, train AS (SELECT * FROM nb_rows WHERE is_train)
SELECT category, 'weekday' AS feature, weekday AS value, count(*) AS n FROM train WHERE weekday IS NOT NULL GROUP BY ALL
UNION ALL SELECT category, 'month', month, count(*) FROM train GROUP BY ALL
UNION ALL SELECT category, 'hour', hour, count(*) FROM train GROUP BY ALL
UNION ALL SELECT category, 'cluster', cluster, count(*) FROM train WHERE cluster IS NOT NULL GROUP BY ALL
"""

# Log score of every class for every test row, by the textbook formula.
_NB_SCORES = f"""
WITH {_NB_ROWS},
train AS (SELECT * FROM nb_rows WHERE is_train),
test AS (SELECT * FROM nb_rows WHERE NOT is_train),
cls AS (SELECT category, count(*) AS nc FROM train GROUP BY category),
tot AS (SELECT count(*) AS total FROM train),
card AS (SELECT count(DISTINCT weekday) AS vw, count(DISTINCT month) AS vm,
                count(DISTINCT hour) AS vh, count(DISTINCT cluster) AS vc FROM train),
cw AS (SELECT category, weekday AS value, count(*) AS n FROM train GROUP BY ALL),
cm AS (SELECT category, month AS value, count(*) AS n FROM train GROUP BY ALL),
ch AS (SELECT category, hour AS value, count(*) AS n FROM train GROUP BY ALL),
cc AS (SELECT category, cluster AS value, count(*) AS n FROM train GROUP BY ALL),
scores AS (
  SELECT t.rid, t.incident_id, t.category AS actual, t.d, c.category,
         ln(c.nc / tot.total)
         + ln((coalesce(cw.n, 0) + 1) / (c.nc + card.vw))
         + ln((coalesce(cm.n, 0) + 1) / (c.nc + card.vm))
         + ln((coalesce(ch.n, 0) + 1) / (c.nc + card.vh))
         + ln((coalesce(cc.n, 0) + 1) / (c.nc + card.vc)) AS log_score
  FROM test t CROSS JOIN cls c CROSS JOIN tot CROSS JOIN card
  LEFT JOIN cw ON cw.category = c.category AND cw.value = t.weekday
  LEFT JOIN cm ON cm.category = c.category AND cm.value = t.month
  LEFT JOIN ch ON ch.category = c.category AND ch.value = t.hour
  LEFT JOIN cc ON cc.category = c.category AND cc.value = t.cluster),
preds AS (
  SELECT rid, incident_id, actual, d,
         arg_min(category, (-round(log_score, 9), category)) AS predicted
  FROM scores GROUP BY rid, incident_id, actual, d)"""


def fit_categorical_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed likelihood tables fitted on the odd-week rows."""
    train, _ = _train_test(spark, data_dir)
    model = nb.fit_categorical_nb(train, nb_features())
    return nb.likelihood_table(model)


FIT_CATEGORICAL_NB_SQL = f"""
WITH {_NB_ROWS},
train AS (SELECT * FROM nb_rows WHERE is_train),
cls AS (SELECT category, count(*) AS nc FROM train GROUP BY category),
long AS (
  SELECT category, 'weekday' AS feature, weekday AS value FROM train WHERE weekday IS NOT NULL
  UNION ALL SELECT category, 'month', month FROM train
  UNION ALL SELECT category, 'hour', hour FROM train
  UNION ALL SELECT category, 'cluster', cluster FROM train WHERE cluster IS NOT NULL),
vals AS (SELECT feature, value FROM long GROUP BY ALL
         UNION ALL SELECT DISTINCT feature, NULL FROM long),
card AS (SELECT feature, count(DISTINCT value) AS v FROM long GROUP BY feature),
cnt AS (SELECT category, feature, value, count(*) AS n FROM long GROUP BY ALL)
SELECT c.category, v.feature, v.value, coalesce(cnt.n, 0) AS n,
       (coalesce(cnt.n, 0) + 1) / (c.nc + card.v) AS likelihood
FROM cls c CROSS JOIN vals v JOIN card ON card.feature = v.feature
LEFT JOIN cnt ON cnt.category = c.category AND cnt.feature = v.feature AND cnt.value = v.value
"""


def score_categorical_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log score of every training class for every even-week test row."""
    train, test = _train_test(spark, data_dir)
    model = nb.fit_categorical_nb(train, nb_features())
    return nb.class_scores_long(test, model, nb_features(), ["incident_id"])


SCORE_CATEGORICAL_NB_SQL = _NB_SCORES + """
SELECT incident_id, category, log_score FROM scores
"""


def categorical_predictions(rows: DataFrame, top_up: float = 0.0, seed: int = SEED,
                            features: dict[str, Column] | None = None) -> DataFrame:
    """Fit on the training rows of ``rows`` and predict every test row.

    ``rows`` come from :func:`precinct.operators.features.classifier_rows`;
    ``features`` defaults to :func:`nb_features`. Returns ``(incident_id,
    split, actual, predicted, incident_date)`` for every row; ``predicted`` is
    NULL on training rows. Fitting scans the training rows once; the output
    is one more pass over all rows, scoring only the test rows.
    """
    if top_up > 0:
        rows = feat.top_up_training(rows, top_up, seed, value_cols=ROW_VALUES)
    features = features if features is not None else nb_features()
    model = nb.fit_categorical_nb(rows.filter(F.col("split") == feat.TRAIN), features)
    scored = nb.predict(rows, model, features, where=F.col("split") == feat.TEST)
    return scored.select("incident_id", "split", F.col("category").alias("actual"), "predicted",
                         "incident_date")


def _counted(rows: DataFrame, *more: str) -> DataFrame:
    """Classifier rows that are alike, with their number ``n``; ``more`` columns keep rows apart too."""
    keys = ["split", "category", "day_of_week", "month", "hour", "cluster", *more]
    return stored(joint_counts(rows, keys), "classifier-counts")


def _predict_counted(counts: DataFrame, features: dict[str, Column] | None = None) -> DataFrame:
    """Fit on the training rows among ``counts`` and predict the test rows: ``actual``, ``predicted``, ``n`` and the rest."""
    features = features if features is not None else nb_features()
    model = nb.fit_categorical_nb(counts.filter(F.col("split") == feat.TRAIN), features, times="n")
    test = counts.filter(F.col("split") == feat.TEST)
    return nb.predict(test, model, features).withColumnRenamed("category", "actual")


def predict_categorical_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted category of every even-week test row (model trained on odd weeks)."""
    preds = categorical_predictions(classifier_input(spark, data_dir))
    return preds.filter(F.col("split") == feat.TEST).select("incident_id", "actual", "predicted")


PREDICT_CATEGORICAL_NB_SQL = _NB_SCORES + """
SELECT incident_id, actual, predicted FROM preds
"""


def categorical_nb_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the categorical model on the even-week rows."""
    return evaluation.accuracy(_predict_counted(_counted(classifier_input(spark, data_dir))), times="n")


CATEGORICAL_NB_ACCURACY_SQL = _NB_SCORES + """
SELECT count(*) FILTER (WHERE actual = predicted) AS correct, count(*) AS total,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE actual = predicted) / count(*) END
       AS accuracy_pct
FROM preds
"""


def nb_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (actual, predicted) over the even-week test rows."""
    return evaluation.confusion_matrix(_predict_counted(_counted(classifier_input(spark, data_dir))), times="n")


NB_CONFUSION_MATRIX_SQL = _NB_SCORES + """
SELECT actual, predicted, count(*) AS n FROM preds GROUP BY actual, predicted
"""


def nb_per_category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, precision and recall per category on the even-week test rows."""
    return evaluation.per_class_metrics(_predict_counted(_counted(classifier_input(spark, data_dir))), times="n")


NB_PER_CATEGORY_METRICS_SQL = _NB_SCORES + """,
cats AS (SELECT actual AS category FROM preds UNION SELECT predicted FROM preds WHERE predicted IS NOT NULL)
SELECT c.category,
       count(*) FILTER (WHERE p.actual = c.category) AS support,
       count(*) FILTER (WHERE p.predicted = c.category) AS predicted,
       count(*) FILTER (WHERE p.actual = c.category AND p.predicted = c.category) AS correct,
       CAST(count(*) FILTER (WHERE p.actual = c.category AND p.predicted = c.category) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE p.predicted = c.category), 0) AS precision,
       CAST(count(*) FILTER (WHERE p.actual = c.category AND p.predicted = c.category) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE p.actual = c.category), 0) AS recall
FROM cats c CROSS JOIN preds p GROUP BY c.category
"""


def nb_accuracy_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the categorical model per ISO week of the test rows."""
    rows = classifier_input(spark, data_dir).withColumns({
        "iso_year": iso_week_year("incident_date"),
        "iso_week": F.weekofyear("incident_date").cast("int")})
    return evaluation.accuracy(_predict_counted(_counted(rows, "iso_year", "iso_week")), ["iso_year", "iso_week"], times="n")


NB_ACCURACY_BY_WEEK_SQL = _NB_SCORES + """
SELECT CAST(isoyear(d) AS INTEGER) AS iso_year, CAST(week(d) AS INTEGER) AS iso_week,
       count(*) FILTER (WHERE actual = predicted) AS correct, count(*) AS total,
       100.0 * count(*) FILTER (WHERE actual = predicted) / count(*) AS accuracy_pct
FROM preds GROUP BY ALL
"""


def categorical_nb_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       top_up: float = 0.4, seed: int = SEED) -> DataFrame:
    """The full categorical classifier job: split with top-up, fit, predict, measure.

    Writes the test rows' ``actual,predicted`` pairs as headerless CSV to
    ``output_dir`` (or a fresh folder under the checkpoint folder) and their
    accuracy as a one-row table beside it, in a folder of the same name ending
    in ``-accuracy``. Returns one row per used row: ``(incident_id, split,
    actual, predicted)``, as stored under the checkpoint folder.
    """
    preds = categorical_predictions(classifier_input(spark, data_dir), top_up, seed)
    preds = stored(preds.select("incident_id", "split", "actual", "predicted"), "nb-rows")
    target = (output_dir or scratch_path(spark, "nb-predictions")).rstrip("/")
    test = preds.filter(F.col("split") == feat.TEST)
    write_headerless_csv(test.select("actual", "predicted"), target)
    evaluation.accuracy(test).write.parquet(f"{target}-accuracy")
    return preds


def nb_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the categorical model with all four features and with each one left out.

    Odd ISO weeks train and even ISO weeks test, with no top-up. A feature
    whose removal costs little accuracy adds little to the model. Returns
    ``(dropped, features, correct, total, accuracy_pct)``: ``dropped`` is
    'none' for the full model, ``features`` the features used, comma-joined.
    The model is fitted once: leaving a feature out changes none of the
    other counts, so each variant is the full model scored on fewer
    features, over the counts of alike rows from one scan.
    """
    counts = _counted(classifier_input(spark, data_dir))
    full = nb_features()
    variants = [("none", full)] + [(name, {k: c for k, c in full.items() if k != name})
                                   for name in full]
    # One fit serves every variant: leaving a feature out changes no other count.
    model = nb.fit_categorical_nb(counts.filter(F.col("split") == feat.TRAIN), full, times="n")
    test = counts.filter(F.col("split") == feat.TEST).withColumnRenamed("category", "actual")
    out = None
    for dropped, features in variants:
        acc = evaluation.accuracy(nb.predict(test, model, features), times="n").select(
            F.lit(dropped).alias("dropped"), F.lit(",".join(features)).alias("features"),
            "correct", "total", "accuracy_pct")
        out = acc if out is None else out.unionByName(acc)
    table = stored(out, "feature-ablation")
    model.release()
    return table


def _ablation_sql(features: dict[str, str]) -> str:
    """Accuracy rows of the textbook model over each feature subset of the ablation."""
    variants = [("none", list(features))] + [(d, [f for f in features if f != d]) for d in features]
    ctes = [_NB_ROWS, "train AS (SELECT * FROM nb_rows WHERE is_train)",
            "test AS (SELECT * FROM nb_rows WHERE NOT is_train)",
            "cls AS (SELECT category, count(*) AS nc FROM train GROUP BY category)",
            "tot AS (SELECT count(*) AS total FROM train)",
            "card AS (SELECT " + ", ".join(f"count(DISTINCT {f}) AS v_{f}" for f in features)
            + " FROM train)"]
    ctes += [f"c_{f} AS (SELECT category, {f} AS value, count(*) AS n FROM train GROUP BY ALL)"
             for f in features]
    selects = []
    for dropped, used in variants:
        terms = " + ".join(f"ln((coalesce(c_{f}.n, 0) + 1) / (c.nc + card.v_{f}))" for f in used)
        joins = " ".join(f"LEFT JOIN c_{f} ON c_{f}.category = c.category AND c_{f}.value = t.{f}"
                         for f in used)
        ctes.append(f"""s_{dropped} AS (
  SELECT t.rid, t.category AS actual, c.category, ln(c.nc / tot.total) + {terms} AS log_score
  FROM test t CROSS JOIN cls c CROSS JOIN tot CROSS JOIN card {joins})""")
        ctes.append(f"""p_{dropped} AS (
  SELECT rid, actual, arg_min(category, (-round(log_score, 9), category)) AS predicted
  FROM s_{dropped} GROUP BY rid, actual)""")
        selects.append(f"""SELECT '{dropped}' AS dropped, '{",".join(used)}' AS features,
       count(*) FILTER (WHERE actual = predicted) AS correct, count(*) AS total,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE actual = predicted) / count(*) END
       AS accuracy_pct
FROM p_{dropped}""")
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + "\nUNION ALL\n".join(selects)


NB_FEATURE_ABLATION_SQL = _ablation_sql(
    {"weekday": "weekday", "month": "month", "hour": "hour", "cluster": "cluster"})


PREDICTION_FILE_SCHEMA = "actual string, predicted string"


def categorical_nb_saved_predictions(spark: SparkSession, data_dir: str,
                                     output_dir: str | None = None, top_up: float = 0.4,
                                     seed: int = SEED) -> DataFrame:
    """Accuracy recomputed from the prediction file that :func:`categorical_nb_job` writes.

    Runs the job with its output in ``output_dir`` (or a fresh folder under
    the checkpoint folder), reads the headerless ``actual,predicted`` CSV
    back and measures ``(correct, total, accuracy_pct)`` from the file alone,
    as a consumer of the file would; it equals the accuracy that the job stores.
    """
    target = output_dir or scratch_path(spark, "nb-predictions")
    categorical_nb_job(spark, data_dir, output_dir=target, top_up=top_up, seed=seed)
    saved = read_headerless_csv(spark, target, PREDICTION_FILE_SCHEMA)
    return evaluation.accuracy(saved)


TOP_UP_SHARES = (0.0, 0.2, 0.4, 0.6)


def nb_top_up_sweep(spark: SparkSession, data_dir: str, shares=TOP_UP_SHARES,
                    seed: int = SEED) -> DataFrame:
    """Categorical Naive Bayes accuracy for several top-up shares on the same seeded draws.

    Each share moves that fraction of even-week rows into training (the
    draws are fixed by the rows' values, so a larger share keeps every row a
    smaller one moved); the rest of the even-week rows are the test set.
    Shows how much a little same-period training data helps the model.
    Returns ``(top_up, train_rows, correct, total, accuracy_pct)``. Alike rows are
    counted once for all shares, by the smallest share that moves them.
    """
    shares = sorted(float(share) for share in shares)
    rows = classifier_input(spark, data_dir)
    draw = uniform_draw(seed, *ROW_VALUES)
    stays = sum((F.when(draw >= share, 1).otherwise(0) for share in shares), F.lit(0))
    counts = _counted(rows.withColumn("stays", F.when(F.col("split") == feat.TEST, stays).otherwise(0)), "stays")
    parts = []
    for k, share in enumerate(shares):
        moved = F.when(F.col("stays") <= k, feat.TRAIN).otherwise(F.col("split"))
        own = counts.withColumn("split", moved)
        trained = own.filter(F.col("split") == feat.TRAIN).withColumnRenamed("category", "actual")
        preds = _predict_counted(own).unionByName(trained, allowMissingColumns=True)
        number = lambda where: F.coalesce(F.sum(F.when(where, F.col("n"))), F.lit(0))
        test = F.col("split") == feat.TEST
        parts.append(preds.agg(F.lit(share).alias("top_up"), number(~test).alias("train_rows"),
                               number(test & (F.col("actual") == F.col("predicted"))).alias("correct"), number(test).alias("total")))
    pct = F.try_divide(F.col("correct") * F.lit(100.0), F.col("total").cast("double"))
    return reduce(DataFrame.unionByName, parts).withColumn("accuracy_pct", pct)


# -- multinomial Naive Bayes on hashed tokens ------------------------------------------------


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of the whole clustered input numbered 0.0, 1.0, ... in code-point order."""
    labels = mn.index_labels(read_clustered(spark, data_dir)).labels
    return spark.createDataFrame([(c, float(i)) for i, c in enumerate(labels)],
                                 "category string, label double")


INDEX_LABELS_SQL = """
SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS DOUBLE) AS label
FROM (SELECT DISTINCT category FROM clustered_incidents WHERE category IS NOT NULL)
"""


def hash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and hashed term-count vector of every classifier row."""
    rows = mn.hash_features(classifier_input(spark, data_dir))
    return rows.select("incident_id", "tokens", "features")


def labeled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric category label and hashed feature vector of every training row."""
    rows = mn.hash_features(classifier_input(spark, data_dir))
    labels = mn.index_labels(rows)
    train = rows.filter(F.col("split") == feat.TRAIN)
    return labels.transform(train).select("incident_id", "label", "features")


def fit_multinomial_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters of the multinomial model trained on the odd-week rows, one row per class."""
    rows = mn.hash_features(classifier_input(spark, data_dir))
    labels = mn.index_labels(rows)
    fitted = mn.fit_multinomial_nb(rows.filter(F.col("split") == feat.TRAIN), labels)
    return mn.model_table(spark, fitted)


def _fit_counted_multinomial(counts: DataFrame) -> mn.MultinomialNB | None:
    """The multinomial model of the training rows among counted rows; None without any that has a category."""
    train = counts.filter((F.col("split") == feat.TRAIN) & F.col("category").isNotNull())
    if train.isEmpty():
        return None
    return mn.fit_multinomial_nb(mn.hash_features(train), mn.index_labels(counts), times="n")


def multinomial_predictions(rows: DataFrame, top_up: float = 0.0, seed: int = SEED) -> DataFrame:
    """Fit on the training rows, predict the test rows: ``(incident_id, split, actual, predicted)``.

    Odd weeks train and even weeks test; ``top_up`` moves a seeded share of
    even-week rows into training, as the categorical job does. Without a
    training row there is no model and every prediction is NULL. The model is
    fitted on counts of alike rows, so ``rows`` are scanned twice and kept nowhere.
    """
    if top_up > 0:
        rows = feat.top_up_training(rows, top_up, seed, value_cols=ROW_VALUES)
    fitted = _fit_counted_multinomial(_counted(rows))
    if fitted is None:
        predicted = rows.withColumn("predicted", F.lit(None).cast("string"))
    else:
        predicted = mn.predict_multinomial_nb(mn.hash_features(rows), fitted)
    return predicted.select("incident_id", "split", F.col("category").alias("actual"),
                            F.when(F.col("split") == feat.TEST, F.col("predicted")).alias("predicted"))


def multinomial_nb_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train and test the hashed multinomial model on the week-parity split (no top-up).

    Returns one row per used row, as stored under the checkpoint folder, and writes
    the accuracy on the test rows to ``output_dir`` (or a fresh folder there).
    """
    preds = stored(multinomial_predictions(classifier_input(spark, data_dir)), "multinomial-rows")
    evaluation.accuracy(preds.filter(F.col("split") == feat.TEST)).write.parquet(
        output_dir or scratch_path(spark, "multinomial-accuracy"))
    return preds


def compare_nb_models(spark: SparkSession, data_dir: str, top_up: float = 0.0) -> DataFrame:
    """Accuracy of the categorical and the multinomial model on the same split (no top-up by default)."""
    rows = classifier_input(spark, data_dir)
    if top_up > 0:
        rows = feat.top_up_training(rows, top_up, SEED, value_cols=ROW_VALUES)
    counts = _counted(rows)
    test = counts.filter(F.col("split") == feat.TEST).withColumnRenamed("category", "actual")
    fitted = _fit_counted_multinomial(counts)
    multinomial = (test.withColumn("predicted", F.lit(None).cast("string")) if fitted is None
                   else mn.predict_multinomial_nb(mn.hash_features(test), fitted))
    models = {"categorical": _predict_counted(counts), "multinomial": multinomial}
    parts = [evaluation.accuracy(preds, times="n").select(F.lit(name).alias("model"), "*") for name, preds in models.items()]
    return parts[0].unionByName(parts[1])
