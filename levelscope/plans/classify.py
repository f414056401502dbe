"""Difficulty classifiers on the model table: feature selection, a
reproducible split, standardisation, decision tree, random forest and
k-nearest neighbours, with their confusion matrices and reports.

The decision tree is MLlib's, the forest that of ``levelscope.operators.forest``,
and k-NN the search of ``levelscope.operators.knn``.  The model table is stored
once per run and the classifiers read their columns from it, so the few small
actions that size a split or a search do not recompute the whole feature job.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelscope.functions.columns import md5_order_parts
from levelscope.operators.evaluation import accuracy, classification_report, confusion_matrix
from levelscope.operators.forest import RandomForestClassifier
from levelscope.operators.knn import (
    distinct_vectors,
    knn_classify,
    nearest_neighbours,
    vote_by_neighbours,
)
from levelscope.operators.ranking import asc, number_rows
from levelscope.plans.features import BUILD_MODEL_TABLE_SQL, model_rows, stored_model
from levelscope.session import checkpointed, fresh_work_dir, spread

FEATURES = ["deaths", "avg_hits", "bossIndex", "prankIndex", "enemy_rank", "trap_rank",
            "power_rank"]
LABEL = "difficulty"
SPLIT_SEED = 102
TEST_FRACTION = 0.3
NEIGHBOURS = 8
# Classes left out by the subset experiment.
EXCLUDED_CLASSES = ["Harder", "Expert"]


# -------------------------------------------------------------- feature rows


def select_features(model: DataFrame, features: list[str] = FEATURES,
                    label: str = LABEL) -> DataFrame:
    """(id, features as DOUBLE, label) for rows with every value present."""
    cols = [F.col("id")] + [F.col(f).cast("double").alias(f) for f in features] + [F.col(label)]
    out = model.select(*cols)
    for c in features + [label]:
        out = out.filter(F.col(c).isNotNull())
    return out


def difficulty_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven model features and the difficulty label, complete rows only."""
    return select_features(model_rows(spark, base_dir))


def catalog_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog's model table, stored in a new work folder and read back."""
    return stored_model(spark, model_rows(spark, base_dir), fresh_work_dir(spark, "classify"))


DIFFICULTY_FEATURES_SQL = f"""
SELECT id, {', '.join(f'CAST({f} AS DOUBLE) AS {f}' for f in FEATURES)}, difficulty
FROM ({BUILD_MODEL_TABLE_SQL}) m
WHERE {' AND '.join(f + ' IS NOT NULL' for f in FEATURES)} AND difficulty IS NOT NULL
"""

# ---------------------------------------------------------------------- split


def split_rows(rows: DataFrame, seed: int = SPLIT_SEED, fraction: float = TEST_FRACTION,
               key: str = "id") -> DataFrame:
    """Add ``split``: the ``ceil(fraction * n)`` rows with the smallest
    ``md5('<seed>:<key>')`` are 'test', the others 'train'.

    The digest order is a distributed global numbering, so no task sorts all rows.
    """
    n = rows.count()
    n_test = math.ceil(fraction * n)
    ranked = number_rows(rows, [asc(p) for p in md5_order_parts(seed, key)] + [asc(key)],
                         "_split_pos")
    return ranked.withColumn(
        "split", F.when(F.col("_split_pos") <= n_test, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_split_pos")


def split_train_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible 70/30 split of the feature rows."""
    rows = select_features(catalog_model(spark, base_dir))
    return split_rows(rows).select("id", "split")


def _split_sql(rows_sql: str) -> str:
    return f"""
SELECT id, CASE WHEN rn <= ceil({TEST_FRACTION} * n) THEN 'test' ELSE 'train' END AS split
FROM (SELECT id, row_number() OVER (ORDER BY md5('{SPLIT_SEED}:' || CAST(id AS VARCHAR))) AS rn,
             count(*) OVER () AS n FROM ({rows_sql}) f) r
"""


SPLIT_TRAIN_TEST_SQL = _split_sql(DIFFICULTY_FEATURES_SQL)

# ------------------------------------------------------------ standardisation


def population_stats(rows: DataFrame, features: list[str] = FEATURES
                     ) -> dict[str, tuple[float, float]]:
    """Population mean and deviation of each feature, from one aggregate row."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    stats = rows.agg(*aggs).first()
    return {f: (stats[f"m_{f}"], stats[f"s_{f}"]) for f in features}


def standardize(rows: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """``(x - mean) / sd`` with population statistics over all rows; a
    constant feature becomes 0."""
    scaled = {}
    for f, (mean, sd) in population_stats(rows, features).items():
        if sd is None or sd == 0:
            scaled[f] = F.lit(0.0)
        else:
            scaled[f] = (F.col(f) - F.lit(mean)) / F.lit(sd)
    return rows.withColumns(scaled)


def scale_weights(rows: DataFrame, features: list[str] = FEATURES) -> list[float]:
    """``1 / sd`` per feature (0 for a constant one): distances over
    standardised features, computed from raw differences."""
    return [0.0 if not sd else 1.0 / sd for _, sd in population_stats(rows, features).values()]


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven features standardised over all rows."""
    rows = select_features(catalog_model(spark, base_dir))
    return standardize(rows).select("id", LABEL, *FEATURES)


def _standardize_sql(rows_sql: str) -> str:
    scaled = ", ".join(
        f"CASE WHEN stddev_pop({f}) OVER () = 0 THEN 0.0 ELSE ({f} - avg({f}) OVER ()) "
        f"/ stddev_pop({f}) OVER () END AS {f}" for f in FEATURES)
    return f"SELECT id, difficulty, {scaled} FROM ({rows_sql}) f"


STANDARDIZE_FEATURES_SQL = _standardize_sql(DIFFICULTY_FEATURES_SQL)

# ---------------------------------------------------------------------- k-NN


def prepared_rows(model: DataFrame, exclude: list[str] | None = None
                  ) -> tuple[DataFrame, list[float]]:
    """Feature rows of a stored model table, optionally without some classes,
    with their split, and the standardisation weights fitted on all of them."""
    rows = select_features(model)
    if exclude:
        rows = rows.filter(~F.col(LABEL).isin(exclude))
    return split_rows(rows), scale_weights(rows)


def knn_predictions(prepared: tuple[DataFrame, list[float]], exact: bool = True) -> DataFrame:
    rows, weights = prepared
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    return knn_classify(train, test, FEATURES, key="id", label=LABEL, k=NEIGHBOURS,
                        exact=exact, weights=weights)


def knn_difficulty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out difficulty predicted by the majority of the 8 nearest
    training levels in standardised feature space."""
    return knn_predictions(prepared_rows(catalog_model(spark, base_dir)))


def approx_knn_difficulty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest-neighbour prediction with the approximate (bounded) search."""
    return knn_predictions(prepared_rows(catalog_model(spark, base_dir)), exact=False)


def class_subset_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """k-NN again without the Harder and Expert classes, rescaled and resplit."""
    return knn_predictions(prepared_rows(catalog_model(spark, base_dir), exclude=EXCLUDED_CLASSES))


def knn_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion matrix of the k-NN predictions, zero cells included."""
    return confusion_matrix(checkpointed(knn_difficulty(spark, base_dir)))


def knn_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the k-NN predictions."""
    return classification_report(checkpointed(knn_difficulty(spark, base_dir)))


def knn_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of held-out levels predicted right by k-NN."""
    return accuracy(knn_difficulty(spark, base_dir))


def _knn_sql(rows_sql: str) -> str:
    # Distances over standardised features, from raw differences over the deviation.
    d2 = " + ".join(f"CASE WHEN w.s_{f} > 0 THEN pow((te.{f} - tr.{f}) * (1.0 / w.s_{f}), 2) "
                    f"ELSE 0 END" for f in FEATURES)
    sds = ", ".join(f"stddev_pop({f}) AS s_{f}" for f in FEATURES)
    return f"""
WITH z AS ({rows_sql}),
w AS (SELECT {sds} FROM z),
s AS ({_split_sql(rows_sql)}),
tr AS (SELECT z.* FROM z JOIN s USING (id) WHERE s.split = 'train'),
te AS (SELECT z.* FROM z JOIN s USING (id) WHERE s.split = 'test'),
d AS (SELECT te.id, tr.id AS tid, tr.difficulty AS lab, {d2} AS d2 FROM te, tr, w),
nn AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY id ORDER BY floor(sqrt(d2) * 1e9 + 0.5), tid) <= 8),
v AS (SELECT id, lab, count(*) AS c FROM nn GROUP BY id, lab),
p AS (SELECT id, lab FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY c DESC, lab) = 1)
SELECT te.id, te.difficulty, p.lab AS prediction FROM te JOIN p ON p.id = te.id
"""


KNN_DIFFICULTY_SQL = _knn_sql(DIFFICULTY_FEATURES_SQL)
CLASS_SUBSET_EXPERIMENT_SQL = _knn_sql(
    f"SELECT * FROM ({DIFFICULTY_FEATURES_SQL}) x "
    f"WHERE difficulty NOT IN ({', '.join(repr(c) for c in EXCLUDED_CLASSES)})")

KNN_CONFUSION_MATRIX_SQL = f"""
WITH p AS ({KNN_DIFFICULTY_SQL}),
c AS (SELECT difficulty AS x FROM p UNION SELECT prediction FROM p)
SELECT a.x AS difficulty, b.x AS prediction,
       (SELECT count(*) FROM p WHERE p.difficulty = a.x AND p.prediction = b.x) AS n
FROM c a, c b
"""

KNN_ACCURACY_SQL = f"""
SELECT count(*) AS n, avg(CASE WHEN difficulty = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({KNN_DIFFICULTY_SQL}) p
"""

KNN_CLASSIFICATION_REPORT_SQL = f"""
WITH p AS ({KNN_DIFFICULTY_SQL}),
c AS (SELECT difficulty AS x FROM p UNION SELECT prediction FROM p),
per AS (
  SELECT c.x AS label,
         (SELECT count(*) FROM p WHERE p.difficulty = c.x AND p.prediction = c.x) AS tp,
         (SELECT count(*) FROM p WHERE p.prediction = c.x) AS predicted,
         (SELECT count(*) FROM p WHERE p.difficulty = c.x) AS support
  FROM c),
m AS (SELECT label, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
             CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall, support FROM per),
f AS (SELECT *, CASE WHEN precision + recall > 0
                     THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
      FROM m)
SELECT label, precision, recall, f1, support FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support),
                 sum(recall * support) / sum(support), sum(f1 * support) / sum(support),
                 sum(support) FROM f
"""

# ------------------------------------------------------------- tree models


def _fit_predict(rows: DataFrame, estimator, features: list[str] = FEATURES) -> DataFrame:
    train = spread(rows.filter(F.col("split") == "train"))
    test = rows.filter(F.col("split") == "test")
    # a class seen only among test rows gets a spare index instead of failing
    indexer = StringIndexer(inputCol=LABEL, outputCol="_label", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=features, outputCol="_features")
    estimator = estimator.setFeaturesCol("_features").setLabelCol("_label").setPredictionCol("_pred")
    fitted = Pipeline(stages=[indexer, assembler, estimator]).fit(train)
    labels = fitted.stages[0].labels
    back = IndexToString(inputCol="_pred", outputCol="prediction", labels=labels)
    return back.transform(fitted.transform(test)).select("id", LABEL, "prediction")


def tree_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unscaled feature rows of the stored model table with their split."""
    return split_rows(select_features(catalog_model(spark, base_dir)))


def decision_tree_difficulty(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Difficulty predicted by a Gini decision tree of depth at most 6."""
    return _fit_predict(tree_rows(spark, base_dir), _tree(seed))


def _tree(seed: int) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(maxDepth=6, impurity="gini", seed=seed, maxBins=64)


def random_forest_difficulty(spark: SparkSession, base_dir: str, seed: int = 42,
                             trees: int = 300, max_depth: int = 8) -> DataFrame:
    """Difficulty predicted by a 300-tree random forest, bootstrap samples and
    square-root feature subsets per split: the class of the highest probability,
    averaged over the trees' leaves.  Depth 8 scores as well as depth 10 or 12 on these
    features at a fraction of the cost (training cost grows with rows x
    trees x nodes)."""
    forest = RandomForestClassifier(numTrees=trees, featureSubsetStrategy="sqrt",
                                    maxDepth=max_depth, maxBins=32, seed=seed)
    return _fit_predict(tree_rows(spark, base_dir), forest)


# ------------------------------------------------- reports of the other models


def decision_tree_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion matrix of the decision tree's test predictions, zero cells included."""
    return confusion_matrix(checkpointed(decision_tree_difficulty(spark, base_dir)))


def decision_tree_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the decision tree."""
    return classification_report(checkpointed(decision_tree_difficulty(spark, base_dir)))


def random_forest_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion matrix of the random forest's test predictions, zero cells included."""
    return confusion_matrix(checkpointed(random_forest_difficulty(spark, base_dir)))


def random_forest_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the random forest."""
    return classification_report(checkpointed(random_forest_difficulty(spark, base_dir)))


def class_subset_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion matrix of k-NN without the Harder and Expert classes."""
    return confusion_matrix(checkpointed(class_subset_experiment(spark, base_dir)))


def class_subset_classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class report of k-NN without the Harder and Expert classes."""
    return classification_report(checkpointed(class_subset_experiment(spark, base_dir)))


def _reports_sql(pred_sql: str) -> tuple[str, str]:
    cm = KNN_CONFUSION_MATRIX_SQL.replace(KNN_DIFFICULTY_SQL, pred_sql)
    rep = KNN_CLASSIFICATION_REPORT_SQL.replace(KNN_DIFFICULTY_SQL, pred_sql)
    return cm, rep


CLASS_SUBSET_CONFUSION_MATRIX_SQL, CLASS_SUBSET_CLASSIFICATION_REPORT_SQL = _reports_sql(
    CLASS_SUBSET_EXPERIMENT_SQL)


def approx_knn_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """(n, agreement): test rows, and the share on which the approximate
    neighbour search predicts what the exact search predicts; tracks the
    approximation's error as the data grows."""
    prepared = prepared_rows(catalog_model(spark, base_dir))
    exact = checkpointed(knn_predictions(prepared)).select("id", F.col("prediction").alias("_e"))
    approx = knn_predictions(prepared, exact=False).select("id", F.col("prediction").alias("_a"))
    same = F.coalesce(F.col("_e") == F.col("_a"), F.lit(False)).cast("double")
    return exact.join(approx, "id").agg(F.count(F.lit(1)).alias("n"),
                                        F.avg(same).alias("agreement"))


# ------------------------------------------------------------- model choices

MAX_NEIGHBOURS = 20


def tune_knn_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """(k, n_test, n_correct, accuracy, is_best) for 1 to 20 neighbours: how many
    held-out levels each number predicts right.  The best is the smallest k with
    the most right predictions.  One search for 20 neighbours serves every k."""
    rows, weights = prepared_rows(catalog_model(spark, base_dir))
    test = rows.filter(F.col("split") == "test")
    asked = distinct_vectors(test, FEATURES, "_qid")
    nearest = nearest_neighbours(rows.filter(F.col("split") == "train"), asked, FEATURES, "_qid",
                                 LABEL, MAX_NEIGHBOURS, weights=weights, train_key="id")
    # levels with the same features and difficulty are counted together
    levels = test.join(asked, FEATURES).groupBy("_qid", LABEL).agg(F.count(F.lit(1)).alias("n"))
    right = F.when(F.col("prediction") == F.col(LABEL), F.col("n")).otherwise(0)
    counts = checkpointed(vote_by_neighbours(nearest, MAX_NEIGHBOURS).join(levels, "_qid")
                          .groupBy("k").agg(F.sum("n").alias("n_test"),
                                            F.sum(right).alias("n_correct")))
    best = counts.agg(F.max_by("k", F.struct("n_correct", -F.col("k")))).first()[0]
    return counts.select(
        "k", "n_test", "n_correct", (F.col("n_correct") / F.col("n_test")).alias("accuracy"),
        (F.col("k") == F.lit(best)).alias("is_best"))


ALL_FEATURES = ["deaths", "star_bits", "coins", "major_sections", "lives_found", "avg_hits",
                "bossIndex", "prankIndex", "enemy_rank", "trap_rank", "power_rank"]
# Features each set leaves out.
FEATURE_SETS = {
    "all": [],
    "no_lives_sections": ["lives_found", "major_sections"],
    "no_coins_bits": ["lives_found", "major_sections", "coins", "star_bits"],
}


def compare_feature_sets(rows: DataFrame, sets: dict[str, list[str]], seed: int = 42) -> DataFrame:
    """One decision tree per feature set, trained and tested on the same split
    ``rows``: (feature_set, n_features, n_train, n_test, baseline, accuracy).
    ``baseline`` is the accuracy of always saying the commonest training class."""
    classes = rows.groupBy(LABEL).agg(F.count_if(F.col("split") == "train").alias("train"),
                                      F.count_if(F.col("split") == "test").alias("test"))
    # one row per class; the first of equally common classes is the baseline
    top = classes.orderBy(F.col("train").desc(), LABEL).first()
    totals = classes.agg(F.sum("train"), F.sum("test")).first()
    out = None
    for name, features in sets.items():
        tested = _fit_predict(rows, _tree(seed), features).agg(
            F.lit(name).alias("feature_set"), F.lit(len(features)).alias("n_features"),
            F.lit(totals[0]).cast("long").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
            F.lit(top["test"] / totals[1]).alias("baseline"),
            F.avg((F.col("prediction") == F.col(LABEL)).cast("double")).alias("accuracy"))
        out = tested if out is None else out.unionByName(tested)
    return out


def feature_set_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether a decision tree predicts difficulty better without lives,
    sections, coins and star bits among its features."""
    rows = split_rows(select_features(catalog_model(spark, base_dir), ALL_FEATURES))
    return compare_feature_sets(rows, {
        name: [f for f in ALL_FEATURES if f not in left_out]
        for name, left_out in FEATURE_SETS.items()})
