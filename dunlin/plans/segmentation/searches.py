"""Hyperparameter searches for client clustering: number of clusters, DBSCAN radius, scaling and initialisation."""

from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.defaults import SEED
from dunlin.operators.clustering.dbscan import NOISE, DbscanParams, dbscan
from dunlin.operators.clustering.kmeans import (
    KMeansParams,
    fit_kmeans,
    with_cluster_labels,
)
from dunlin.operators.clustering.separation import (
    VALIDITY_INDICES,
    compute_validity_indices,
)
from dunlin.operators.frames import (
    map_concurrently,
    create_small_table,
    union_by_name,
    summarise,
    run_concurrently,
)
from dunlin.operators.sensitivity import cell_scores, factor_effects
from dunlin.plans.segmentation.grouping import default_min_samples
from dunlin.plans.segmentation.ratings import client_feature_base
from dunlin.segments.space import SCALERS, ClientSpace
from dunlin.sources.store import Store
from dunlin.sources.workspace import pin

# Candidate values for the single-parameter searches over k and eps.
K_VALUES = (2, 3, 4, 5)
N_INIT_PER_K = 10
EPS_VALUES = (0.5, 0.75, 1.0, 1.25, 1.5, 2.0, 2.5, 3.0)

# Parameter grids for the full grid search. Experiments are numbered with the last parameter varying fastest.
KMEANS_GRID = {
    "k": (2, 3, 4, 5, 6),
    "init": ("k-means++", "random"),
    "n_init": (10, 20, 50),
    "scaler": SCALERS,
    "use_log1p": (True, False),
}
DBSCAN_GRID = {
    "scaler": ("robust",),
    "use_log1p": (True,),
    "eps": (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5),
    "min_samples": (3, 5, 10),
}
RELEVANT_SILHOUETTE_RANGE = 0.05

_PARAM_NAMES = list(KMEANS_GRID | DBSCAN_GRID)
_EXPERIMENT_SCHEMA = (
    "experiment_id int, algorithm string, k int, init string, n_init int, scaler string, use_log1p boolean, "
    "eps double, min_samples int"
)


def kmeans_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate k-means for k from 2 to 5; ``mejor`` flags the k with the highest silhouette score."""
    points = ClientSpace.fit(client_feature_base(spark, data_dir)).points
    param_sets = [KMeansParams(k, "k-means++", N_INIT_PER_K) for k in K_VALUES]
    results = _evaluate_kmeans(points, param_sets).filter("k < n_members")
    best_k = results.selectExpr("max_by(k, struct(silhouette, -k))").scalar()
    return results.select(
        "k",
        F.col("n_members").alias("n_clientes"),
        "min_size",
        "max_size",
        "inertia",
        *VALIDITY_INDICES,
        (F.col("k") == best_k).alias("mejor"),
    )


def dbscan_eps_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare DBSCAN clusters and noise across ``eps`` values. All values are evaluated in the same two passes."""
    points = ClientSpace.fit(client_feature_base(spark, data_dir)).points
    min_samples = default_min_samples(points.count())
    return _evaluate_dbscan(
        points, [DbscanParams(eps, min_samples) for eps in EPS_VALUES]
    ).select(
        "eps",
        "min_samples",
        "n_clusters",
        "n_core",
        "n_noise",
        "max_size",
        "noise_ratio",
        "davies_bouldin",
        "calinski_harabasz",
        "silhouette",
    )


def cluster_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run 141 clustering configurations and publish the effect of each parameter and parameter pair on the silhouette."""
    clients = client_feature_base(spark, data_dir)
    scalings = list(product(KMEANS_GRID["scaler"], KMEANS_GRID["use_log1p"]))
    scaled_points = dict(
        zip(
            scalings,
            map_concurrently(
                spark,
                lambda scaling: ClientSpace.fit(clients, *scaling).points,
                scalings,
            ),
        )
    )

    def run_kmeans(scaling: tuple[str, bool]) -> DataFrame:
        return _with_scaling_params(
            _evaluate_kmeans(
                scaled_points[scaling], _expand_grid(KMeansParams, KMEANS_GRID)
            ),
            *scaling,
        )

    def run_dbscan() -> DataFrame:
        return _with_scaling_params(
            _evaluate_dbscan(
                scaled_points["robust", True], _expand_grid(DbscanParams, DBSCAN_GRID)
            ),
            "robust",
            True,
        )

    results = union_by_name(
        *run_concurrently(
            spark,
            lambda: union_by_name(*map_concurrently(spark, run_kmeans, scalings)),
            run_dbscan,
        )
    )
    grid = _build_experiment_grid(spark)
    joined = grid.join(
        results, [grid[name].eqNullSafe(results[name]) for name in _PARAM_NAMES]
    )
    experiments = pin(
        joined.select(
            grid["*"],
            F.col("n_clusters").alias("n_clusters_found"),
            "noise_ratio",
            "inertia",
            *VALIDITY_INDICES,
        )
    )
    main_effect_scores = cell_scores(
        experiments, combinations(["algorithm", *_PARAM_NAMES], 1), "silhouette"
    )
    interaction_scores = cell_scores(
        experiments.filter("algorithm = 'KMeans'"),
        combinations(KMEANS_GRID, 2),
        "silhouette",
    )
    Store(spark, output_dir).publish(
        clustering_experiments=experiments,
        setting_effects=factor_effects(main_effect_scores, RELEVANT_SILHOUETTE_RANGE),
        setting_interactions=factor_effects(
            interaction_scores, RELEVANT_SILHOUETTE_RANGE
        ),
    )
    return experiments


def _expand_grid(
    params_cls: type[KMeansParams] | type[DbscanParams], grid: dict
) -> list:
    return [
        params_cls(*values)
        for values in product(*(grid[name] for name in params_cls._fields))
    ]


def _with_scaling_params(results: DataFrame, scaler: str, use_log1p: bool) -> DataFrame:
    return results.withColumns({"scaler": F.lit(scaler), "use_log1p": F.lit(use_log1p)})


def _build_experiment_grid(spark: SparkSession) -> DataFrame:
    rows = []
    for algorithm, grid in (("KMeans", KMEANS_GRID), ("DBSCAN", DBSCAN_GRID)):
        for values in product(*(grid.get(name, [None]) for name in _PARAM_NAMES)):
            rows.append((len(rows) + 1, algorithm, *values))
    return create_small_table(spark, rows, _EXPERIMENT_SCHEMA)


def _evaluate_kmeans(points: DataFrame, param_sets: list[KMeansParams]) -> DataFrame:
    """Fit and evaluate each parameter set. Many converge to the same solution, so solutions are deduplicated first."""
    solutions = fit_kmeans(points, "cliente_id", param_sets, SEED)
    unique_solutions = {solution.centres.tobytes(): solution for solution in solutions}
    run_by_centroids = {
        centroids: run for run, centroids in enumerate(unique_solutions)
    }
    runs = create_small_table(
        points.sparkSession,
        (
            (
                *params,
                solution.inertia,
                0.0,
                run_by_centroids[solution.centres.tobytes()],
            )
            for params, solution in zip(param_sets, solutions)
        ),
        "k int, init string, n_init int, inertia double, noise_ratio double, run int",
    )
    labelled = pin(with_cluster_labels(points, list(unique_solutions.values())))
    return pin(
        runs.join(
            compute_validity_indices(labelled, "cliente_id", len(unique_solutions)),
            "run",
        )
    )


def _evaluate_dbscan(points: DataFrame, settings: list[DbscanParams]) -> DataFrame:
    labelled = dbscan(points, "cliente_id", settings)
    point_type_counts = summarise(
        labelled.selectExpr("posexplode(arrays_zip(core, labels)) AS (run, client)"),
        "run",
        n_core="count_if(client.core)",
        n_noise=f"count_if(client.labels = {NOISE})",
        noise_ratio=f"count_if(client.labels = {NOISE}) / count(*)",
    )
    rows = ((run, *params) for run, params in enumerate(settings))
    runs = create_small_table(
        points.sparkSession, rows, "run int, eps double, min_samples int"
    )
    return pin(
        runs.join(point_type_counts, "run").join(
            compute_validity_indices(labelled, "cliente_id", len(settings)), "run"
        )
    )
