"""Classification and clustering jobs over the point tables.

Labelled points carry 16 values and a 0/1 label; unlabelled points carry 68
values.  A row is used only when its vector is complete (the right length,
no null value) and, for labelled points, its label is 0 or 1.  Training
counts every valid row, repeated rows included; predictions are reported
once per distinct point id.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skarv.learn import gmm, kmeans, logistic, naive_bayes
from skarv.learn.vectors import valid_labeled, valid_vector
from skarv.session import scratch_path
from skarv.sources.models import save_model
from skarv.sources.tables import read_table
from skarv.sources.versioned import current_version, read_current, write_version

LABELED_DIM = 16
POINT_DIM = 68
K = 6
KMEANS_ITERATIONS = 10
EM_ITERATIONS = 10
TRACE_MAX_STEPS = 20


# Inputs --------------------------------------------------------------------

def labeled(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_labeled(read_table(spark, base_dir, "labeled_points"), LABELED_DIM)


def training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return labeled(spark, base_dir).where(F.col("subset") == "train")


def test_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return labeled(spark, base_dir).where(F.col("subset") == "test").dropDuplicates(["point_id"])


def points(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "points").where(valid_vector("features", POINT_DIM))


def start_mixture(spark: SparkSession, base_dir: str) -> gmm.Mixture:
    return gmm.Mixture.from_table(read_table(spark, base_dir, "mixture_start"))


def start_centers(spark: SparkSession, base_dir: str) -> list[list[float]]:
    """Centre c is the mean of starting mixture component c - 1."""
    return [list(m) for m in start_mixture(spark, base_dir).means]


def start_weights(spark: SparkSession, base_dir: str) -> list[float]:
    return logistic.weights_from_table(read_table(spark, base_dir, "weight_start"))


# Naive Bayes ---------------------------------------------------------------

def nb_model(spark: SparkSession, base_dir: str) -> naive_bayes.GaussianNB:
    return naive_bayes.fit(training_rows(spark, base_dir), LABELED_DIM)


def class_priors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training points per class and their share."""
    counts = training_rows(spark, base_dir).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # The window spans the aggregated rows only: one per label, at most two.
    return counts.select("label", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def gaussian_class_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per class and feature: rows, mean and population variance."""
    wide = naive_bayes.class_stats(training_rows(spark, base_dir), LABELED_DIM)
    per_feature = F.array(*[F.struct(F.lit(j + 1).alias("feature"), F.col(f"m{j}").alias("mean"),
                                     F.col(f"v{j}").alias("variance")) for j in range(LABELED_DIM)])
    return wide.select("label", "n", F.inline(per_feature)).select(
        "label", "feature", "n", "mean", "variance")


def naive_bayes_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log scores and prediction for every distinct valid point, training and test."""
    model = nb_model(spark, base_dir)
    pts = labeled(spark, base_dir).dropDuplicates(["point_id"])
    return naive_bayes.predict(model, pts).select("point_id", "subset", "score0", "score1", "prediction")


def nb_test_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    model = nb_model(spark, base_dir)
    return naive_bayes.predict(model, test_points(spark, base_dir)).select("point_id", "label", "prediction")


def naive_bayes_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on the training points, predict every distinct test point."""
    return nb_test_predictions(spark, base_dir)


def naive_bayes_job(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[DataFrame, float | None]:
    """Train, save the model tables, predict the test points and report accuracy."""
    model = nb_model(spark, base_dir)
    save_model(model.counts_table(spark), f"{out_dir}/class_counts")
    save_model(model.gaussians_table(spark), f"{out_dir}/gaussians")
    preds = naive_bayes.predict(model, test_points(spark, base_dir)).select("point_id", "label", "prediction")
    preds.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    return preds, accuracy(preds)


def naive_bayes_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test points per (label, prediction), all four pairs present."""
    preds = nb_test_predictions(spark, base_dir)
    pairs = [(y, p) for y in (0, 1) for p in (0, 1)]
    counts = preds.agg(*[F.count_if((F.col("label") == y) & (F.col("prediction") == p)).alias(f"c{y}{p}")
                         for y, p in pairs])
    cells = F.array(*[F.struct(F.lit(y).alias("label"), F.lit(p).alias("prediction"),
                               F.col(f"c{y}{p}").alias("n")) for y, p in pairs])
    return counts.select(F.inline(cells))


# Logistic regression -------------------------------------------------------

def logistic_gradient_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights after one gradient-ascent step from the stored start."""
    w0 = start_weights(spark, base_dir)
    res = logistic.likelihood_and_gradient(training_rows(spark, base_dir), w0)
    return logistic.weights_table(spark, logistic.step(w0, res.gradient))


def _one_step(spark: SparkSession, base_dir: str):
    train = training_rows(spark, base_dir).select("label", "features")
    w0 = start_weights(spark, base_dir)
    _, trace = logistic.train(train, w0, max_iter=1)
    n = train.count()
    return n, trace[0]


def logistic_log_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training log-likelihood under the start weights and after one step."""
    n, row = _one_step(spark, base_dir)
    return spark.createDataFrame([(n, row.ll_before, row.ll_after)], "n long, ll_old double, ll_new double")


def logistic_convergence_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether one step changed the log-likelihood by less than the tolerance."""
    _, row = _one_step(spark, base_dir)
    change = row.ll_after - row.ll_before
    return spark.createDataFrame([(row.ll_before, row.ll_after, change, abs(change) < logistic.TOLERANCE)],
                                 "ll_old double, ll_new double, change double, converged boolean")


def logistic_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every distinct valid point with the stored weights."""
    w = start_weights(spark, base_dir)
    pts = labeled(spark, base_dir).dropDuplicates(["point_id"])
    return logistic.predict(w, pts).select("point_id", "subset", "z", "probability", "prediction")


def trained_weights(spark: SparkSession, base_dir: str, max_iter: int = 1,
                    out_dir: str | None = None) -> tuple[list[float], list[logistic.TraceRow]]:
    train = training_rows(spark, base_dir).select("label", "features")

    def save(row: logistic.TraceRow) -> None:
        if out_dir is not None:
            save_model(logistic.weights_table(spark, row.weights), f"{out_dir}/weights_step_{row.step}")

    return logistic.train(train, start_weights(spark, base_dir), max_iter=max_iter, on_step=save)


def lr_test_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    w, _ = trained_weights(spark, base_dir)
    return logistic.predict(w, test_points(spark, base_dir)).select("point_id", "label", "prediction")


def logistic_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train from the stored weights (one step) and predict the test points."""
    return lr_test_predictions(spark, base_dir)


def logistic_job(spark: SparkSession, base_dir: str, out_dir: str):
    """Train saving weights after each step, report likelihoods and accuracy."""
    w, trace = trained_weights(spark, base_dir, out_dir=out_dir)
    preds = logistic.predict(w, test_points(spark, base_dir)).select("point_id", "label", "prediction")
    preds.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    return preds, trace, accuracy(preds)


def logistic_training_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each gradient step until the likelihood change is below 1000 or 20 steps."""
    _, trace = trained_weights(spark, base_dir, max_iter=TRACE_MAX_STEPS)
    return spark.createDataFrame([(t.step, t.ll_before, t.ll_after, t.converged) for t in trace],
                                 "step int, ll_before double, ll_after double, converged boolean")


def accuracy(preds: DataFrame) -> float | None:
    row = preds.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("a")).first()
    return row["a"]


def prediction_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out accuracy of both models on the distinct test points."""
    def summary(name: str, preds: DataFrame) -> DataFrame:
        return preds.agg(F.lit(name).alias("model"), F.count(F.lit(1)).alias("test_points"),
                         F.count_if(F.col("label") == F.col("prediction")).alias("correct"))
    both = summary("naive_bayes", nb_test_predictions(spark, base_dir)).unionByName(
        summary("logistic", lr_test_predictions(spark, base_dir)))
    return both.withColumn("accuracy", F.when(F.col("test_points") > 0,
                                              F.col("correct") / F.col("test_points")))


# K-means -------------------------------------------------------------------

def kmeans_init_centers(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Six centres copied from six different randomly chosen points."""
    return kmeans.init_centers(points(spark, base_dir), K, seed)


def kmeans_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest starting centre and its squared distance per distinct point."""
    pts = points(spark, base_dir).dropDuplicates(["point_id"])
    return kmeans.assign(pts, start_centers(spark, base_dir)).select("point_id", "cluster", "distance")


def kmeans_update_centers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the rows assigned to each starting centre."""
    centers = start_centers(spark, base_dir)
    res = kmeans.assignment_pass(points(spark, base_dir), centers, POINT_DIM)
    rows = [(c, res.counts[c], [s / res.counts[c] for s in res.sums[c]])
            for c in sorted(res.counts) if res.counts[c] > 0]
    return spark.createDataFrame(rows, "cluster int, n long, center array<double>")


def kmeans_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> kmeans.KMeansRun:
    def store(i: int, centers: list[list[float]]) -> None:
        if out_dir is not None:
            save_model(kmeans.centers_table(spark, centers), f"{out_dir}/centers_iter_{i}")
    return kmeans.lloyd(points(spark, base_dir), start_centers(spark, base_dir),
                        KMEANS_ITERATIONS, on_iteration=store)


def kmeans_cost_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost and non-empty clusters at the start and after each of ten updates."""
    run = kmeans_run(spark, base_dir)
    return spark.createDataFrame([(i, c, n) for i, (c, n) in enumerate(zip(run.costs, run.nonempty))],
                                 "iteration int, cost double, nonempty int")


def kmeans_centers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final centres after ten updates and the rows assigned to each."""
    run = kmeans_run(spark, base_dir)
    return spark.createDataFrame(
        [(i + 1, [float(v) for v in c], int(run.final_counts.get(i + 1, 0))) for i, c in enumerate(run.centers)],
        "cluster int, center array<double>, n long")


def kmeans_clustering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label every distinct point with its cluster after ten updates."""
    run = kmeans_run(spark, base_dir)
    pts = points(spark, base_dir).dropDuplicates(["point_id"])
    return kmeans.assign(pts, run.centers).select("point_id", "cluster")


def kmeans_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Train storing centres per iteration, save the model, write labelled points."""
    run = kmeans_run(spark, base_dir, out_dir)
    save_model(kmeans.centers_table(spark, run.centers), f"{out_dir}/model")
    labels = kmeans.assign(points(spark, base_dir).dropDuplicates(["point_id"]), run.centers)
    labels.select("point_id", "cluster").write.mode("overwrite").parquet(f"{out_dir}/labels")
    return labels.select("point_id", "cluster")


# Gaussian mixtures ---------------------------------------------------------

def gmm_responsibilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posterior of each starting component for each distinct point."""
    pts = points(spark, base_dir).dropDuplicates(["point_id"])
    return gmm.responsibilities(pts, start_mixture(spark, base_dir))


def gmm_update_weights_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """M-step weights and means from the starting mixture's responsibilities."""
    stats = gmm.collect_stats(points(spark, base_dir), start_mixture(spark, base_dir))
    weights, means = gmm.weights_and_means(stats)
    rows = [(c, float(weights[c]), None if not np.all(np.isfinite(means[c])) else [float(v) for v in means[c]])
            for c in range(len(weights))]
    return spark.createDataFrame(rows, "component int, weight double, mean array<double>")


def _fitted(spark: SparkSession, base_dir: str, two_pass: bool = False, singular=gmm.is_flat):
    pts = points(spark, base_dir).select("point_id", "features").persist()
    start = start_mixture(spark, base_dir)
    fitted, first = gmm.em_step(pts, start, two_pass, singular=singular)
    return pts, start, fitted, first


def _cov_rows(covs: np.ndarray) -> list:
    return [[[float(v) for v in row] for row in c] for c in covs]


def gmm_update_covariances(spark: SparkSession, base_dir: str) -> DataFrame:
    """M-step covariances around the updated means."""
    pts, _, fitted, _ = _fitted(spark, base_dir, singular=gmm.determinant_is_zero)
    pts.unpersist()
    return spark.createDataFrame(list(enumerate(_cov_rows(fitted.covs))),
                                 "component int, cov array<array<double>>")


def gmm_fitted_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mixture after one standard EM iteration: weights, means and covariances.

    This is the model table the clustering job saves and labels points with.
    """
    pts, _, fitted, _ = _fitted(spark, base_dir)
    pts.unpersist()
    return fitted.table(spark)


def gmm_two_pass_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """EM variant: covariances use responsibilities recomputed with the new weights and means."""
    pts, _, fitted, _ = _fitted(spark, base_dir, two_pass=True, singular=gmm.determinant_is_zero)
    pts.unpersist()
    return fitted.table(spark)


def gmm_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component of highest density under the stored mixture (weights ignored)."""
    pts = points(spark, base_dir).dropDuplicates(["point_id"])
    return gmm.score(pts, start_mixture(spark, base_dir))


def gmm_clustering(spark: SparkSession, base_dir: str) -> DataFrame:
    """One EM iteration from the start, then label each distinct point."""
    pts, _, fitted, _ = _fitted(spark, base_dir)
    pts.unpersist()
    labelled = gmm.score(points(spark, base_dir).dropDuplicates(["point_id"]), fitted)
    return labelled.select("point_id", "component")


def gmm_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Fit, save the updated mixture as a model table, write labelled points."""
    pts, _, fitted, _ = _fitted(spark, base_dir)
    pts.unpersist()
    save_model(fitted.table(spark), f"{out_dir}/model")
    labelled = gmm.score(points(spark, base_dir).dropDuplicates(["point_id"]), fitted)
    labelled.write.mode("overwrite").parquet(f"{out_dir}/labels")
    return labelled.select("point_id", "component")


def gmm_log_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mixture log-likelihood of the rows before and after one EM iteration."""
    pts, _, fitted, first = _fitted(spark, base_dir)
    n_after, ll_after = gmm.log_likelihood(pts, fitted)
    pts.unpersist()
    return spark.createDataFrame([(first.n, first.ll, ll_after)], "n long, ll_start double, ll_after double")


def gmm_soft_clustering(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Each distinct point's most probable component after ten EM iterations, with the probability.

    The mixture of every iteration is a version of the table ``model_dir``; a run that is given
    the table of an earlier one goes on from it.
    """
    pts = points(spark, base_dir).select("point_id", "features").persist()
    fitted = gmm.fit(pts, start_mixture(spark, base_dir), EM_ITERATIONS, model_dir or scratch_path(spark, "mixture"))
    pts.unpersist()
    return gmm.memberships(points(spark, base_dir).dropDuplicates(["point_id"]), fitted)


# Stored models -------------------------------------------------------------

def train_models(spark: SparkSession, base_dir: str, model_dir: str) -> None:
    """Train a mixture, a naive Bayes and a logistic model and store each as tables under ``model_dir``.

    The logistic model is trained by one step from its newest stored weights, so every run
    takes it further; the others are fitted anew.
    """
    def store(table: DataFrame, name: str) -> None:
        write_version(spark, table.coalesce(1), f"{model_dir}/{name}")

    mixture, _ = gmm.em_step(points(spark, base_dir), start_mixture(spark, base_dir))
    store(mixture.table(spark), "mixture")
    bayes = nb_model(spark, base_dir)
    store(bayes.counts_table(spark), "class_counts")
    store(bayes.gaussians_table(spark), "gaussians")
    stored = current_version(spark, f"{model_dir}/logistic")
    weights = (logistic.weights_from_table(read_current(spark, f"{model_dir}/logistic")) if stored
               else start_weights(spark, base_dir))
    found = logistic.likelihood_and_gradient(training_rows(spark, base_dir), weights)
    store(logistic.weights_table(spark, logistic.step(weights, found.gradient)), "logistic")


def score_with_models(spark: SparkSession, base_dir: str, model_dir: str) -> DataFrame:
    """Predictions of the models stored under ``model_dir`` for every distinct valid point: ``model, point_id, prediction``."""
    table = lambda name: read_current(spark, f"{model_dir}/{name}")
    mixture = gmm.score(points(spark, base_dir).dropDuplicates(["point_id"]), gmm.Mixture.from_table(table("mixture")))
    known = labeled(spark, base_dir).dropDuplicates(["point_id"])
    bayes = naive_bayes.predict(naive_bayes.GaussianNB.from_tables(table("class_counts"), table("gaussians")), known)
    weighed = logistic.predict(logistic.weights_from_table(table("logistic")), known)
    parts = [("mixture", mixture.withColumnRenamed("component", "prediction")), ("naive_bayes", bayes), ("logistic", weighed)]
    named = [rows.select(F.lit(name).alias("model"), "point_id", "prediction") for name, rows in parts]
    return named[0].unionByName(named[1]).unionByName(named[2])


def saved_model_scoring(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two training runs, the second going on from what the first stored, then a scoring run.

    The models lie under ``<out_dir>/models``; the predictions are written beside them once and
    returned as written.
    """
    out_dir = out_dir or scratch_path(spark, "scoring")
    for _ in range(2):
        train_models(spark, base_dir, f"{out_dir}/models")
    return write_version(spark, score_with_models(spark, base_dir, f"{out_dir}/models"), f"{out_dir}/predictions")


def train_centers(spark: SparkSession, base_dir: str, model_dir: str, iterations: int) -> None:
    """Train k-means on from the centres stored in ``model_dir``, or from the start, and store the new ones."""
    stored = current_version(spark, model_dir)
    centers = kmeans.centers_from_table(read_current(spark, model_dir)) if stored else start_centers(spark, base_dir)
    found = kmeans.lloyd(points(spark, base_dir), centers, iterations)
    write_version(spark, kmeans.centers_table(spark, found.centers).coalesce(1), model_dir)


def kmeans_model_roundtrip(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Nearest stored centre of each distinct point, and the squared distance, after two training runs."""
    model_dir = model_dir or scratch_path(spark, "centres")
    for _ in range(2):
        train_centers(spark, base_dir, model_dir, KMEANS_ITERATIONS // 2)
    centers = kmeans.centers_from_table(read_current(spark, model_dir))
    return kmeans.assign(points(spark, base_dir).dropDuplicates(["point_id"]), centers)


# Validation ----------------------------------------------------------------

def vector_reasons(df: DataFrame, dim: int, labelled: bool) -> DataFrame:
    """Add ``reason``: the first problem of each row, ``repeated_row`` or ``ok``."""
    f = F.col("features")
    base = (F.when(f.isNull(), F.lit("null_features"))
            .when(F.size(f) != dim, F.lit("wrong_length"))
            .when(F.exists(f, lambda x: x.isNull()), F.lit("null_value")))
    if labelled:
        base = base.when(~F.coalesce(F.col("label").isin(0, 1), F.lit(False)), F.lit("bad_label"))
    return df.withColumn("_base", base)


def _reason_counts(df: DataFrame, dim: int, labelled: bool) -> DataFrame:
    tagged = vector_reasons(df, dim, labelled)
    bad = tagged.where(F.col("_base").isNotNull()).groupBy(F.col("_base").alias("reason")).agg(
        F.count(F.lit(1)).alias("row_count"))
    copies = (tagged.where(F.col("_base").isNull()).drop("_base")
              .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")))
    good = copies.agg(F.count(F.lit(1)).alias("ok"), F.sum(F.col("_n") - 1).alias("repeated_row"))
    good_rows = good.select(F.inline(F.array(
        F.struct(F.lit("ok").alias("reason"), F.col("ok").alias("row_count")),
        F.struct(F.lit("repeated_row").alias("reason"), F.col("repeated_row").alias("row_count")))))
    return bad.unionByName(good_rows).where(F.col("row_count") > 0)


def point_vector_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per table and first problem found, as a gate before learning."""
    pts = _reason_counts(read_table(spark, base_dir, "points"), POINT_DIM, False)
    lab = _reason_counts(read_table(spark, base_dir, "labeled_points"), LABELED_DIM, True)
    return (pts.select(F.lit("points").alias("table_name"), "reason", F.col("row_count").cast("long"))
            .unionByName(lab.select(F.lit("labeled_points").alias("table_name"), "reason",
                                    F.col("row_count").cast("long"))))


def quarantine_invalid_points(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write rows failing a vector check, with the reason, for review."""
    for name, dim, lab in (("points", POINT_DIM, False), ("labeled_points", LABELED_DIM, True)):
        tagged = vector_reasons(read_table(spark, base_dir, name), dim, lab)
        (tagged.where(F.col("_base").isNotNull()).withColumnRenamed("_base", "reason")
         .write.mode("overwrite").parquet(f"{out_dir}/{name}"))
