"""Training and evaluation jobs for the CPU and memory request predictors.

The typed trace and the feature table are built once per input
(fingerprinted by the trace file's size and modification time), written as
Parquet and read back, so the fitting passes read materialised columnar tables
instead of re-running the parse, and a lost executor re-reads files instead of
recomputing lineage.  Linear models come from one distributed pass of Gram
sums; trees come from sums of binned rows and are kept as MLlib models.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rightsize import __version__
from rightsize.operators import clean, features, linear, models, scoring
from rightsize.operators.features import FeatureState, Scaler, fit_feature_state, fit_scaler
from rightsize.plans.common import scoring_requests, trace
from rightsize.sources import storage
from rightsize.sources.schema import FEATURE_COLUMNS, FROZEN_MANIFEST, TARGETS
from rightsize.sources.tables import ensure_checkpoint_dir, job_dir, table_path

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5
RIDGE_ALPHAS = [0.01, 0.1, 1.0, 10.0, 100.0]
MODEL_ORDER = ["random_forest", "ridge", "boosted_trees"]
TARGET_ORDER = ["cpu", "memory"]
LASSO_PENALTY = 1e-4
ROWS_PER_FILE = 500_000  # of the feature table, at most
TREES = {"random_forest": RandomForestRegressionModel, "boosted_trees": GBTRegressionModel}


# ------------------------------------------------------------ feature table


def data_key(spark: SparkSession, tables_dir: str, *names: str) -> str:
    """Fingerprint of input tables (the trace by default): path, size and
    modification time of each."""
    parts = [_table_fingerprint(spark, tables_dir, n) for n in (names or ("job_trace",))]
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def _table_fingerprint(spark: SparkSession, tables_dir: str, name: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    st = fs.getFileStatus(path)
    total = st.getLen() if not st.isDirectory() else fs.getContentSummary(path).getLength()
    return f"{tables_dir}|{name}|{total}|{st.getModificationTime()}"


@dataclass
class TrainingData:
    table: DataFrame  # row_id, 42 features, 2 clipped targets, split, fold
    state: FeatureState
    root: str


def training_data(spark: SparkSession, tables_dir: str) -> TrainingData:
    """Feature table with split and fold columns, written once per input."""
    settings = repr((__version__, models.ForestParams(), models.BoostingParams(), RIDGE_ALPHAS, FOLDS, TEST_SHARE, SEED))
    run = f"{data_key(spark, tables_dir)}-{hashlib.sha1(settings.encode()).hexdigest()[:8]}"
    root = job_dir(spark, "training", run)
    return write_training_data(spark, lambda: trace(spark, tables_dir), root)


def write_training_data(spark: SparkSession, typed: Callable[[], DataFrame], root: str, new_levels: bool = False, stored: bool = False) -> TrainingData:
    """The feature table of a typed trace under ``root``, unless it is there.

    ``new_levels`` gives events and clusters outside the standard layout their
    own indicators.  ``stored`` says that the typed trace is read from a columnar
    table already, so that it needs no copy.
    """
    tpath = os.path.join(root, "features")
    spath = os.path.join(root, "feature_state.json")
    if not (storage.path_exists(spark, os.path.join(tpath, "_SUCCESS")) and storage.path_exists(spark, spath)):
        # Parse the dict texts once: the typed trace is written (columnar,
        # partitioned by cluster and day) and every later pass reads only the
        # columns it needs from it.
        typed_path = os.path.join(root, "typed_trace")
        if not stored:
            storage.write_typed_trace(typed(), typed_path)
        t = typed() if stored else storage.read_typed_trace(spark, typed_path)
        st = fit_feature_state(t)
        if new_levels:
            st = st.with_new_levels()
        fm = features.feature_matrix(t, st).withColumns({
            "split": clean.split_column(F.col("row_id"), TEST_SHARE, SEED),
            "fold": clean.fold_column(F.col("row_id"), FOLDS, SEED),
        })
        storage.overwrite(_spread(fm, t.count()), tpath)
        spark.createDataFrame([(json.dumps(st.to_dict()),)], "s string").coalesce(1).write.mode(
            "overwrite").text(spath)
    st_json = spark.read.text(spath).first()[0]
    st = FeatureState(**json.loads(st_json))
    return TrainingData(spark.read.parquet(tpath), st, root)


def _spread(table: DataFrame, rows: int) -> DataFrame:
    """The table in even parts, a multiple of the cores, so that no task of the many passes over it is the last.

    The fixed order of rows makes forests, which draw rows by their place, the same each time.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    return table.repartition(cores * max(1, -(-rows // (cores * ROWS_PER_FILE))), "row_id").sortWithinPartitions("row_id")


# ------------------------------------------------------------- linear paths


def standardized_gram(df: DataFrame, scaler: Scaler, group=None) -> dict[int, linear.Gram]:
    """Gram sums of the standardised features and both targets, per group."""
    z = df.select(*[F.col(c) for c in ("row_id", "fold") if c in df.columns],
                  *scaler.exprs(), *[F.col(c) for c in TARGETS.values()])
    return linear.gram_sums(z, scaler.columns, list(TARGETS.values()),
                            group if group is not None else None)


def ridge_grid(grams: dict[int, linear.Gram], alphas=RIDGE_ALPHAS, folds=FOLDS) -> list[dict]:
    """cv_rmse per target and alpha from per-fold Gram sums."""
    rows = []
    for ti, target in enumerate(TARGET_ORDER):
        scores = []
        for alpha in alphas:
            mses = []
            for k in range(1, folds + 1):
                if k not in grams:
                    continue
                train = linear.total(grams, [f for f in range(1, folds + 1) if f != k])
                b, w = linear.ridge_solve(train, ti, alpha)
                mses.append(grams[k].sse(ti, b, w) / grams[k].n)
            scores.append(float(np.sqrt(np.mean(mses))))
        best = min(range(len(alphas)), key=lambda i: (scores[i], alphas[i]))
        for i, alpha in enumerate(alphas):
            rows.append({"target": target, "alpha": float(alpha), "cv_rmse": scores[i], "chosen": i == best})
    return rows


def ridge_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold choice of the ridge penalty per target on the standardised
    training rows; the chosen penalty is refitted on all training rows and
    written as a predictor table."""
    td = training_data(spark, tables_dir)
    train = td.table.where(F.col("split") == "train")
    scaler = fit_scaler(train)
    grams = standardized_gram(train, scaler, F.col("fold"))
    rows = ridge_grid(grams)
    chosen = {r["target"]: r["alpha"] for r in rows if r["chosen"]}
    full = linear.total(grams, list(grams))
    fitted = {t: linear.ridge_solve(full, i, chosen[t]) for i, t in enumerate(TARGET_ORDER)}
    storage.overwrite(predictor_frame(spark, scaler, fitted), os.path.join(td.root, "ridge_refit"))
    return spark.createDataFrame(rows, "target string, alpha double, cv_rmse double, chosen boolean")


def predictor_frame(spark: SparkSession, scaler: Scaler, fitted: dict[str, tuple[float, np.ndarray]]) -> DataFrame:
    """A linear model in the deployed predictor layout (target, position,
    feature, centre, scale, weight)."""
    rows = []
    for t, (b, w) in fitted.items():
        rows.append((t, -1, "intercept", 0.0, 1.0, float(b)))
        for i, c in enumerate(scaler.columns):
            rows.append((t, i, c, float(scaler.means[i]), float(scaler.scales[i]), float(w[i])))
    return spark.createDataFrame(rows, "target string, position int, feature string, centre double, scale double, weight double")


def fit_ridge(spark: SparkSession, tables_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge weights (alpha 1) per target on all standardised feature rows, with the
    weight norm."""
    td = training_data(spark, tables_dir)
    scaler = fit_scaler(td.table)
    g = standardized_gram(td.table, scaler)[0]
    rows = []
    for i, t in enumerate(TARGET_ORDER):
        b, w = linear.ridge_solve(g, i, alpha)
        norm = float(np.linalg.norm(w))
        rows.append((t, -1, "intercept", float(b), norm))
        rows += [(t, j, c, float(w[j]), norm) for j, c in enumerate(FEATURE_COLUMNS)]
    return spark.createDataFrame(rows, "target string, position int, feature string, weight double, weight_norm double")


def fit_ols_lasso(spark: SparkSession, tables_dir: str, lam: float = LASSO_PENALTY) -> DataFrame:
    """Fitted values of least squares and lasso per target on all standardised feature
    rows."""
    td = training_data(spark, tables_dir)
    scaler = fit_scaler(td.table)
    g = standardized_gram(td.table, scaler)[0]
    z = td.table.select("row_id", *scaler.exprs())
    preds = []
    for i, t in enumerate(TARGET_ORDER):
        b, w = linear.ols_solve(g, i)
        preds.append(linear.linear_prediction(b, w, FEATURE_COLUMNS).alias(f"ols_{t}"))
        b, w = linear.lasso_solve(g, i, lam)
        preds.append(linear.linear_prediction(b, w, FEATURE_COLUMNS).alias(f"lasso_{t}"))
    out = z.select("row_id", *preds)
    return out.select("row_id", "ols_cpu", "lasso_cpu", "ols_memory", "lasso_memory")


LEARNING_FRACTIONS = [float(x) for x in np.linspace(0.05, 1.0, 8)]
_VALID_SLOT = 15  # group slot of a fold's validation rows in the Gram pass


def _cut_points(ranked: DataFrame, sizes: dict[tuple[int, int], int], n_train: dict[int, int]) -> dict:
    """The (u, row_id) of the size-th row of each fold's training part in
    (u, row_id) order, for every (fold, size step).

    u is a uniform hash, so the row sits near u = size / n; a narrow bracket
    around that point holds a few standard deviations of rows.  Rows below
    the bracket are only counted; rows inside it are ranked by a window per
    (fold, step), so no task sees more than one bracket.
    """
    width = 6.0
    while True:
        spec = {}
        for (k, si), size in sizes.items():
            n = max(n_train[k], 1)
            p = (size - 0.5) / n
            sd = (max(p * (1 - p), 1e-12) / n) ** 0.5
            spec[(k, si)] = (max(0.0, p - width * sd - 2.0 / n), min(1.0, p + width * sd + 2.0 / n))
        below = ranked.agg(*[
            F.count_if((F.col("fold") != k) & (F.col("u") < F.lit(lo))).alias(f"b_{k}_{si}")
            for (k, si), (lo, _) in spec.items()
        ]).first()
        inside = ranked.select("row_id", "u", F.explode(F.array(*[
            F.when((F.col("fold") != k) & (F.col("u") >= F.lit(lo)) & (F.col("u") <= F.lit(hi)),
                   F.struct(F.lit(k).alias("k"), F.lit(si).alias("si")))
            for (k, si), (lo, hi) in spec.items()
        ])).alias("e")).where(F.col("e").isNotNull()).select("row_id", "u", "e.k", "e.si")
        w = Window.partitionBy("k", "si").orderBy("u", "row_id")
        want = F.element_at(F.create_map(*[
            x for (k, si), size in sizes.items() for x in (F.lit(f"{k}_{si}"), F.lit(size - below[f"b_{k}_{si}"]))
        ]), F.concat_ws("_", F.col("k").cast("string"), F.col("si").cast("string")))
        hits = inside.withColumn("rn", F.row_number().over(w)).where(F.col("rn") == want).collect()
        cuts = {(r["k"], r["si"]): (r["u"], r["row_id"]) for r in hits}
        if len(cuts) == len(sizes):
            return cuts
        width *= 2


def learning_curve(spark: SparkSession, tables_dir: str, alpha: float = 10.0) -> DataFrame:
    """Ridge learning curve over five folds: for each fold, nested training
    subsets of exactly floor(fraction x training rows) rows - the first rows
    by a seeded hash of row_id - at eight fractions from 5% to 100%.

    One Gram pass covers everything: each row is summed into its validation
    slot and, for every other fold, into the smallest size step that includes
    it; each size's training Gram is then a prefix sum of steps.
    """
    td = training_data(spark, tables_dir)
    scaler = fit_scaler(td.table)
    ranked = td.table.withColumn("u", clean.hash_unit(F.col("row_id"), "size", SEED))
    counts = {r["fold"]: r["count"] for r in td.table.groupBy("fold").count().collect()}
    total_rows = sum(counts.values())
    folds = sorted(counts)
    n_train = {k: total_rows - counts[k] for k in folds}
    sizes = {(k, si): max(1, int(frac * n_train[k])) for k in folds for si, frac in enumerate(LEARNING_FRACTIONS)}
    cuts = _cut_points(ranked, sizes, n_train)
    nb = len(LEARNING_FRACTIONS)

    def step_of(k: int):
        # Smallest size step whose cut row is at or after this row.
        step = F.lit(nb)
        for si in reversed(range(nb)):
            cu, cr = cuts[(k, si)]
            at_or_before = (F.col("u") < F.lit(cu)) | ((F.col("u") == F.lit(cu)) & (F.col("row_id") <= F.lit(cr)))
            step = F.when(at_or_before, F.lit(si)).otherwise(step)
        return step

    slots = F.explode(F.array(
        *[F.when(F.col("fold") != k, F.lit(k * 16) + step_of(k)) for k in folds],
        F.col("fold") * F.lit(16) + F.lit(_VALID_SLOT),
    )).alias("slot")
    z = ranked.select(*scaler.exprs(), *[F.col(c) for c in TARGETS.values()], slots).where(
        F.col("slot").isNotNull() & (F.col("slot") % 16 != nb))
    grams = linear.gram_sums(z, FEATURE_COLUMNS, list(TARGETS.values()), F.col("slot"))
    rows = []
    for ti, target in enumerate(TARGET_ORDER):
        for si, frac in enumerate(LEARNING_FRACTIONS):
            tr_mse, va_mse, va_rmse, ns = [], [], [], []
            for k in folds:
                tr = linear.total(grams, [k * 16 + b for b in range(si + 1)])
                va = grams[k * 16 + _VALID_SLOT]
                b, w = linear.ridge_solve(tr, ti, alpha)
                tr_mse.append(tr.sse(ti, b, w) / tr.n)
                v = va.sse(ti, b, w) / va.n
                va_mse.append(v)
                va_rmse.append(np.sqrt(v))
                ns.append(tr.n)
            rows.append((target, "ridge", frac, float(np.mean(ns)), float(np.sqrt(np.mean(tr_mse))),
                         float(np.sqrt(np.mean(va_mse))), float(np.std(va_rmse))))
    return spark.createDataFrame(
        rows, "target string, model string, train_fraction double, train_rows double, "
        "train_rmse double, valid_rmse double, valid_sd double")


# --------------------------------------------------------------- the bundle


@dataclass
class Bundle:
    """Fitted state, scaler, six models and their test metrics."""

    state: FeatureState
    scaler: Scaler
    ridge: dict[str, tuple[float, list[float]]]
    ridge_alpha: dict[str, float]
    forests: dict[str, object]
    boosted: dict[str, object]
    metrics: list[dict]
    train_rows: int
    test_rows: int
    root: str
    best: dict[str, str] = field(default_factory=dict)

    def manifest(self) -> dict:
        best = {m["target"]: m for m in self.metrics if m["is_best"]}

        def met(t):
            return {"rmse": best[t]["rmse"], "mae": best[t]["mae"], "r2": best[t]["r2"]}

        return {
            "version": __version__, "time_unit": self.state.time_unit,
            "target_cpu": TARGETS["cpu"], "target_memory": TARGETS["memory"],
            "feature_columns": self.state.feature_columns, "event_columns": self.state.event_columns,
            "cluster_columns": self.state.cluster_columns, "n_features": len(self.state.feature_columns),
            "cpu_clip_upper": self.state.cpu_clip_upper, "mem_clip_upper": self.state.mem_clip_upper,
            "cpi_median_fill": self.state.cpi_median_fill, "mapi_median_fill": self.state.mapi_median_fill,
            "best_cpu_model_file": f"cpu_{best['cpu']['model']}",
            "best_mem_model_file": f"memory_{best['memory']['model']}",
            "train_rows": self.train_rows, "test_rows": self.test_rows,
            "best_cpu_metrics": met("cpu"), "best_mem_metrics": met("memory"),
        }

    def predictor(self) -> scoring.LinearPredictor:
        terms, intercepts = {}, {}
        for t, (b, w) in self.ridge.items():
            intercepts[t] = float(b)
            terms[t] = [(c, self.scaler.means[i], self.scaler.scales[i], float(w[i]))
                        for i, c in enumerate(self.scaler.columns)]
        return scoring.LinearPredictor(intercepts, terms)

    def predict(self, feats: DataFrame, key: str) -> DataFrame:
        """Unclamped predictions of the best model per target."""
        vec = models.assemble(feats, self.scaler.columns)
        preds = {}
        for t in TARGET_ORDER:
            name = self.best[t]
            if name == "ridge":
                preds[t] = feats.select(key, self.predictor().expression(t).alias(f"raw_{t}"))
            else:
                m = self.forests[t] if name == "random_forest" else self.boosted[t]
                preds[t] = m.transform(vec).select(key, F.col("prediction").alias(f"raw_{t}"))
        return preds["cpu"].join(preds["memory"], key)

    def score(self, requests: DataFrame, key: str = "request_id") -> DataFrame:
        feats = scoring.epoch_request_features(requests, self.state, key)
        raw = self.predict(feats, key)
        hi = scoring.bounds(self.state)
        return raw.select(key, *(F.bround(scoring.clamp(F.col(f"raw_{t}"), hi[t]), 6).alias(t) for t in TARGET_ORDER))

    # -- persistence

    def save(self, spark: SparkSession, path: str) -> None:
        for t in TARGET_ORDER:
            self.forests[t].write().overwrite().save(os.path.join(path, "models", f"{t}_random_forest"))
            self.boosted[t].write().overwrite().save(os.path.join(path, "models", f"{t}_boosted_trees"))
        storage.overwrite(predictor_frame(spark, self.scaler, {t: (b, np.array(w)) for t, (b, w) in self.ridge.items()}),
                          os.path.join(path, "ridge"))
        storage.overwrite(spark.createDataFrame(
            [(c, m, s, k) for c, m, s, k in zip(self.scaler.columns, self.scaler.means, self.scaler.scales,
                                                self.scaler.constant)],
            "feature string, centre double, scale double, constant boolean"), os.path.join(path, "scaler"))
        storage.overwrite(metrics_frame(spark, self.metrics), os.path.join(path, "metrics"))
        spark.createDataFrame([self.manifest()], FROZEN_MANIFEST).coalesce(1).write.mode("overwrite").json(
            os.path.join(path, "manifest"))
        meta = {"state": self.state.to_dict(), "ridge_alpha": self.ridge_alpha, "best": self.best,
                "train_rows": self.train_rows, "test_rows": self.test_rows}
        spark.createDataFrame([(json.dumps(meta),)], "s string").coalesce(1).write.mode("overwrite").text(
            os.path.join(path, "meta"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Bundle":
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
        sc = spark.read.parquet(os.path.join(path, "scaler")).collect()
        order = {c: i for i, c in enumerate(FeatureState(**meta["state"]).feature_columns)}
        sc = sorted(sc, key=lambda r: order[r["feature"]])
        scaler = Scaler([r["feature"] for r in sc], [r["centre"] for r in sc], [r["scale"] for r in sc],
                        [r["constant"] for r in sc])
        ridge = {}
        for r in spark.read.parquet(os.path.join(path, "ridge")).collect():
            b, w = ridge.setdefault(r["target"], [0.0, [0.0] * len(order)])
            if r["position"] < 0:
                ridge[r["target"]][0] = r["weight"]
            else:
                w[r["position"]] = r["weight"]
        metrics = [r.asDict() for r in spark.read.parquet(os.path.join(path, "metrics")).collect()]
        forests = {t: RandomForestRegressionModel.load(os.path.join(path, "models", f"{t}_random_forest"))
                   for t in TARGET_ORDER}
        boosted = {t: GBTRegressionModel.load(os.path.join(path, "models", f"{t}_boosted_trees"))
                   for t in TARGET_ORDER}
        return Bundle(FeatureState(**meta["state"]), scaler, {t: (v[0], v[1]) for t, v in ridge.items()},
                      meta["ridge_alpha"], forests, boosted, metrics, meta["train_rows"], meta["test_rows"],
                      path, meta["best"])


def metrics_frame(spark: SparkSession, metrics: list[dict]) -> DataFrame:
    """A metrics list as a table."""
    return spark.createDataFrame(
        [(m["target"], m["model"], m["rmse"], m["mae"], m["r2"], m["train_rows"], m["test_rows"], m["is_best"])
         for m in metrics],
        "target string, model string, rmse double, mae double, r2 double, train_rows long, test_rows long, "
        "is_best boolean")


def fit_tree(name: str, rows: DataFrame, target: str, cols: list[str] | None = None):
    """A random forest or boosted trees for one target, from rows with a features vector or the columns ``cols``."""
    if name == "random_forest":
        return models.fit_forests(rows, [TARGETS[target]], cols=cols)[0]
    # Boosting stops early on a held-out tenth of the training rows.
    held = clean.hash_unit(F.col("row_id"), "early_stop", SEED) < F.lit(models.BoostingParams().validation_share)
    return models.fit_boosting(rows.withColumn("is_valid", held), TARGETS[target], validation_col="is_valid", cols=cols)


def fit_trees(spark: SparkSession, td: TrainingData, *names: str) -> dict[str, dict[str, object]]:
    """The named tree models of every target, fitted on the training rows."""
    train, cols = td.table.where(F.col("split") == "train"), td.state.feature_columns
    fitted = {}
    for name in names:
        if name == "random_forest":
            found = models.fit_forests(train, [TARGETS[t] for t in TARGET_ORDER], cols=cols)  # all in the same passes
        else:
            found = models.side_by_side(spark, [partial(fit_tree, name, train, t, cols) for t in TARGET_ORDER], td.table.count() // models.LIGHTER)
        fitted[name] = dict(zip(TARGET_ORDER, found))
    return fitted


def saved_trees(spark: SparkSession, td: TrainingData, *names: str) -> dict[str, dict[str, object]]:
    """Like :func:`fit_trees`, but each kind of model is fitted and saved on first use only."""
    root = os.path.join(td.root, "trees")
    missing = [n for n in names if not storage.path_exists(spark, os.path.join(root, n, "saved", "_SUCCESS"))]
    for name, fitted in fit_trees(spark, td, *missing).items() if missing else ():
        for t, m in fitted.items():
            m.write().overwrite().save(os.path.join(root, name, t))
        spark.createDataFrame([(t,) for t in fitted], "target string").coalesce(1).write.mode("overwrite").text(
            os.path.join(root, name, "saved"))
    return {n: {t: TREES[n].load(os.path.join(root, n, t)) for t in TARGET_ORDER} for n in names}


def train_bundle(spark: SparkSession, td: TrainingData, trees: Callable = fit_trees) -> Bundle:
    """Fit forest, ridge (penalty by five-fold search) and boosted trees per
    target; evaluate unclamped test predictions; keep them with row_id.

    ``trees`` gives the tree models: new ones, or those saved for this data.
    """
    test = models.assemble(td.table, td.state.feature_columns).where(F.col("split") == "test")
    counts = {r["split"]: r["count"] for r in td.table.groupBy("split").count().collect()}
    n_train, n_test = int(counts.get("train", 0)), int(counts.get("test", 0))

    scaler = fit_scaler(td.table.where(F.col("split") == "train"), td.state.feature_columns)
    grams = standardized_gram(td.table.where(F.col("split") == "train"), scaler, F.col("fold"))
    grid = ridge_grid(grams)
    alphas = {r["target"]: r["alpha"] for r in grid if r["chosen"]}
    full = linear.total(grams, list(grams))
    ridge = {}
    for i, t in enumerate(TARGET_ORDER):
        b, w = linear.ridge_solve(full, i, alphas[t])
        ridge[t] = (float(b), [float(x) for x in w])

    fitted = trees(spark, td, *TREES)
    b = Bundle(td.state, scaler, ridge, alphas, fitted["random_forest"], fitted["boosted_trees"], [], n_train, n_test, td.root)
    preds = test_predictions(b, test)
    ppath = os.path.join(td.root, "test_predictions")
    storage.overwrite(preds, ppath)
    preds = spark.read.parquet(ppath)
    b.metrics = evaluate(preds, n_train, n_test)
    b.best = {m["target"]: m["model"] for m in b.metrics if m["is_best"]}
    return b


def test_predictions(b: Bundle, test_vec: DataFrame) -> DataFrame:
    """Long table: row_id, target, model, actual, predicted (unclamped).  All models predict a row in the same pass."""
    predictor, rows, parts = b.predictor(), test_vec, []
    for t in TARGET_ORDER:
        found = {"ridge": predictor.expression(t)}
        for name, m in (("random_forest", b.forests[t]), ("boosted_trees", b.boosted[t])):
            rows = m.transform(rows).withColumnRenamed("prediction", f"{t}_{name}")
            found[name] = F.col(f"{t}_{name}")
        parts += [F.struct(F.lit(t).alias("target"), F.lit(name).alias("model"), F.col(TARGETS[t]).alias("actual"), p.alias("predicted"))
                  for name, p in found.items()]
    return rows.select("row_id", F.inline(F.array(*parts)))


def evaluate(preds: DataFrame, n_train: int, n_test: int) -> list[dict]:
    """RMSE, MAE and R squared of each model and target from test predictions; marks the
    best per target."""
    rows = preds.groupBy("target", "model").agg(
        *models.metric_aggs(F.col("actual"), F.col("predicted"))
    ).collect()
    out = []
    for r in rows:
        out.append({"target": r["target"], "model": r["model"], "rmse": r["rmse"], "mae": r["mae"],
                    "r2": r["r2"], "train_rows": n_train, "test_rows": n_test, "is_best": False})
    for t in TARGET_ORDER:
        cands = [m for m in out if m["target"] == t]
        if cands:
            best = min(cands, key=lambda m: (m["rmse"] if m["rmse"] is not None else float("inf"),
                                             MODEL_ORDER.index(m["model"])))
            best["is_best"] = True
    out.sort(key=lambda m: (TARGET_ORDER.index(m["target"]), MODEL_ORDER.index(m["model"])))
    return out


def saved_bundle(spark: SparkSession, td: TrainingData) -> Bundle:
    """The bundle of some training data, trained and saved on first use."""
    path = os.path.join(td.root, "bundle")
    if storage.path_exists(spark, os.path.join(path, "meta", "_SUCCESS")):
        return Bundle.load(spark, path)
    b = train_bundle(spark, td, saved_trees)
    b.save(spark, path)
    b.root = path
    return b


def trained_bundle(spark: SparkSession, tables_dir: str) -> Bundle:
    """The bundle for this input, trained and saved on first use."""
    return saved_bundle(spark, training_data(spark, tables_dir))


def train_resource_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of the six models (three per target), with the best marked.
    Saves the bundle, manifest, metrics and test predictions."""
    b = trained_bundle(spark, tables_dir)
    return spark.read.parquet(os.path.join(b.root, "metrics"))


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How do the trained models compare?  Metrics saved with the bundle of this
    input, best model marked; models are fitted only when no bundle exists yet."""
    return train_resource_models(spark, tables_dir).select("target", "model", "rmse", "mae", "r2", "is_best")


# --------------------------------------------------- views of the bundle


def _test_view(spark: SparkSession, tables_dir: str, model: str) -> DataFrame:
    td = training_data(spark, tables_dir)
    rows = models.assemble(td.table, td.state.feature_columns).where(F.col("split") == "test")
    for t, m in saved_trees(spark, td, model)[model].items():
        rows = m.transform(rows).withColumnRenamed("prediction", f"predicted_{t}")
    return rows.select("row_id", "predicted_cpu", "predicted_memory")


def fit_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-forest predictions of the test rows, per target."""
    return _test_view(spark, tables_dir, "random_forest")


def fit_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted-tree predictions of the test rows, per target."""
    return _test_view(spark, tables_dir, "boosted_trees")


def importance_rows(forests: dict[str, object]) -> list[tuple]:
    """Impurity importances of the two forests, per feature."""
    cpu = models.importances(forests["cpu"])
    mem = models.importances(forests["memory"])
    return [(c, i, cpu[i], mem[i]) for i, c in enumerate(FEATURE_COLUMNS)]


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of each feature in the CPU and memory forests."""
    forests = saved_trees(spark, training_data(spark, tables_dir), "random_forest")["random_forest"]
    return spark.createDataFrame(importance_rows(forests), "feature string, position int, cpu_importance double, "
                                 "memory_importance double")


def top_features(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k features with the largest CPU importance, with memory importance alongside."""
    from rightsize.operators.ranking import top_features as top

    return top(feature_importances(spark, tables_dir), k)


def importance_shares(spark: SparkSession, tables_dir: str, keep: int = 10) -> DataFrame:
    """Ranked percentage shares of CPU importance with tiers; the tail folded into
    other."""
    from rightsize.operators.ranking import importance_shares as shares

    return shares(feature_importances(spark, tables_dir), "cpu_importance", keep)


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold RMSE of the best model per target, refitted with the same
    settings on four folds and scored on the fifth."""
    b = trained_bundle(spark, tables_dir)
    td = training_data(spark, tables_dir)
    data = models.assemble(td.table)
    rows = []
    grams = None
    fold_rows = {r["fold"]: r["count"] for r in td.table.groupBy("fold").count().collect()}

    def tree_rmse(t: str, k: int) -> float | None:
        m = fit_tree(b.best[t], data.where(F.col("fold") != k), t)
        scored = m.transform(data.where(F.col("fold") == k))
        return scored.agg(*models.metric_aggs(F.col(TARGETS[t]), F.col("prediction"))).first()["rmse"]

    wanted = [(t, k) for t in TARGET_ORDER if b.best[t] != "ridge" for k in range(1, FOLDS + 1)]
    ensure_checkpoint_dir(spark)
    found = dict(zip(wanted, models.side_by_side(spark, [partial(tree_rmse, *w) for w in wanted], sum(fold_rows.values()))))
    for ti, t in enumerate(TARGET_ORDER):
        name = b.best[t]
        for k in range(1, FOLDS + 1):
            if name == "ridge":
                if grams is None:
                    scaler = fit_scaler(td.table)
                    grams = standardized_gram(td.table, scaler, F.col("fold"))
                tr = linear.total(grams, [f for f in range(1, FOLDS + 1) if f != k])
                bb, w = linear.ridge_solve(tr, ti, b.ridge_alpha[t])
                rmse = float(np.sqrt(grams[k].sse(ti, bb, w) / grams[k].n)) if k in grams else None
            else:
                rmse = found[t, k]
            rows.append([t, k, name, int(fold_rows.get(k, 0)), rmse])
    for t in TARGET_ORDER:
        vals = [r[4] for r in rows if r[0] == t and r[4] is not None]
        mean, sd = float(np.mean(vals)), float(np.std(vals))
        for r in rows:
            if r[0] == t:
                r += [mean, sd]
    return spark.createDataFrame(
        [tuple(r) for r in rows],
        "target string, fold int, model string, fold_rows long, rmse double, mean_rmse double, sd_rmse double")


def model_bundle_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the request table with the bundle, save it to a fresh folder,
    reload it in a new session and score again; returns both scores."""
    td = training_data(spark, tables_dir)
    base = os.path.join(td.root, "roundtrip")
    b = train_bundle(spark, replace(td, root=base))  # models in memory that no file has held yet
    reqs = scoring_requests(spark, tables_dir)
    before = b.score(reqs)
    saved = os.path.join(base, "bundle")
    b.save(spark, saved)
    other = spark.newSession()
    reloaded = Bundle.load(other, saved)
    after = reloaded.score(scoring_requests(other, tables_dir))
    apath = os.path.join(base, "after")
    storage.overwrite(after, apath)
    after = spark.read.parquet(apath)
    return before.join(after.withColumnsRenamed({"cpu": "cpu_after", "memory": "memory_after"}), "request_id").select(
        "request_id", F.col("cpu").alias("cpu_before"), "cpu_after",
        F.col("memory").alias("memory_before"), "memory_after")
