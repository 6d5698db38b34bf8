"""Prepare the feature table for modelling."""

import random
from dataclasses import asdict, astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.defaults import SEED
from dunlin.features.clients import client_features
from dunlin.features.predictors import (
    ID_COLUMNS,
    LABEL_COLUMN,
    PREDICTORS,
    prepare_snapshots,
)
from dunlin.models.preprocessing import Preprocessing
from dunlin.models.training import TEST, TRAIN, TrainingSet, labelled_rows
from dunlin.operators.frames import map_concurrently, create_small_table, summarise
from dunlin.operators.ordered import with_random_row_number
from dunlin.operators.profiling import profile_columns
from dunlin.operators.splits import require_valid_split, stratified_split, with_split
from dunlin.plans.quality.snapshots import validate_snapshots
from dunlin.sources.store import Release, Store
from dunlin.sources.tables import read_table

# Columns jittered during augmentation, and the noise scale as a fraction of each column's standard deviation.
JITTER_COLUMNS = (
    "monto",
    "ratio_monto",
    "mora_promedio_hist",
    "mora_ultimo_tramo",
    "monto_promedio_hist",
    "dias_hasta_vence",
    "num_promesas_rotas",
    "promesas_total",
)
JITTER_SCALE = 0.01

_COLUMN_ROLES = {
    LABEL_COLUMN: "label",
    **dict.fromkeys(ID_COLUMNS, "identifier"),
    **dict.fromkeys(PREDICTORS, "predictor"),
}


def training_data_preparation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    override_checks: bool = True,
) -> DataFrame:
    """Validate the feature table, derive the remaining predictors and publish the modelling artifacts.

    Failed checks abort the run unless ``override_checks`` is set. Returns the columns that preparation adds or changes.
    """
    snapshots = read_table(spark, data_dir, "features_ml")
    return publish_prepared(
        snapshots, Store(spark, output_dir), override_checks
    ).select(
        "factura_id",
        "cliente_id",
        "num_corte",
        "fecha_corte",
        "sin_gestion_previa",
        "dias_desde_ultima_gestion",
        "ultimo_resultado_enc",
        "dias_transcurridos_corte",
        "esta_vencida_al_corte",
        "dias_mora_observable",
        "dias_hasta_vence_pos",
        "cliente_nuevo",
        "intensidad_gestion",
        "friccion_contacto",
        "ratio_promesas_rotas",
        LABEL_COLUMN,
    )


def publish_prepared(
    snapshots: DataFrame, store: Store, override_checks: bool = False
) -> DataFrame:
    """Publish the validation results and, if the checks pass or are overridden, the prepared table and its artifacts.

    The artifacts are the train/test split, preprocessing parameters, class weights, client features, predictor list,
    column summary and run metadata.
    """
    checks = validate_snapshots(snapshots, store, strict=not override_checks)
    prepared = prepare_snapshots(snapshots)
    with store.release() as release:
        release.replace(prepared_features=prepared)
        release.document("predictors", PREDICTORS)
        steps = (_write_split_and_fit, _write_client_base, _write_column_summary)
        metadata = {
            "checks_to_review": sorted(
                row.validacion for row in checks.filter("evidencia > 0").collect()
            )
        }
        for step_metadata in map_concurrently(
            store.spark, lambda step: step(prepared, release), steps
        ):
            metadata |= step_metadata
        release.document("preparation_metadata", metadata)
    return store.read("prepared_features")


def preprocessor_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit imputation, log transform and robust scaling on the training set, save them, and transform both splits.

    Returns the fitted parameters for each predictor, with the mean of its transformed test values.
    """
    labelled_df = labelled_rows(spark, data_dir)
    store = Store(spark, output_dir)
    with store.release() as release:
        _save_preprocessing(
            release, TrainingSet(labelled_df.filter(TRAIN)).preprocessing
        )
    preprocessing = Preprocessing.from_document(store.document("preprocessing"))
    store.publish(
        model_inputs=preprocessing.transform(
            labelled_df, "factura_id", "num_corte", "conjunto", LABEL_COLUMN
        )
    )
    test_means = summarise(
        labelled_df.filter(TEST),
        **{
            scaling.variable: f"avg({scaling.sql()})"
            for scaling in preprocessing.scalings
        },
    )
    schema = "variable string, rol string, relleno double, centro double, escala double, constante boolean"
    params_df = create_small_table(spark, map(astuple, preprocessing.scalings), schema)
    return params_df.join(
        test_means.unpivot([], test_means.columns, "variable", "media_test"), "variable"
    )


def minority_augmentation(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = SEED
) -> DataFrame:
    """Sample the minority training class with replacement and add Gaussian jitter.

    The synthetic rows are never merged into the real data.
    """
    train_df = (
        labelled_rows(spark, data_dir)
        .filter(TRAIN)
        .select("factura_id", "num_corte", LABEL_COLUMN, *JITTER_COLUMNS)
    )
    class_stats = summarise(
        train_df,
        LABEL_COLUMN,
        n="count(*)",
        **{f"{name}_spread": f"stddev_pop({name})" for name in JITTER_COLUMNS},
        **{f"{name}_low": f"min({name})" for name in JITTER_COLUMNS},
    )
    minority_stats = class_stats.orderBy("n", LABEL_COLUMN).head(1)
    minority_label, minority_count = (
        minority_stats[0][:2] if minority_stats else (None, 0)
    )
    rng = random.Random(seed)
    samples = (
        (
            index + 1,
            rng.randint(1, minority_count),
            [rng.gauss() for _ in JITTER_COLUMNS],
        )
        for index in range(min(size, minority_count))
    )
    sampled_df = (
        with_random_row_number(train_df.filter(F.col(LABEL_COLUMN) == minority_label))
        .join(
            create_small_table(
                spark, samples, "muestra int, posicion bigint, shocks array<double>"
            ),
            "posicion",
        )
        .join(
            create_small_table(spark, minority_stats, class_stats.schema), LABEL_COLUMN
        )
    )
    jitter_exprs = (
        _jitter_sql(column, index) for index, column in enumerate(JITTER_COLUMNS)
    )
    return sampled_df.selectExpr(
        "muestra",
        "factura_id",
        "num_corte",
        LABEL_COLUMN,
        *jitter_exprs,
        "1 AS es_augmented",
    )


def _jitter_sql(column: str, index: int) -> str:
    jitter_expr = f"{column} + {JITTER_SCALE}D * {column}_spread * shocks[{index}]"
    return f"if({column}_low >= 0 AND {jitter_expr} < 0, 0, {jitter_expr}) AS {column}"


def _save_preprocessing(release: Release, preprocessing: Preprocessing) -> None:
    release.document(
        "preprocessing",
        asdict(preprocessing) | {"inputs": list(preprocessing.inputs())},
    )


def _write_split_and_fit(prepared: DataFrame, release: Release) -> dict:
    release.replace(division_facturas=stratified_split(prepared))
    split_df = release.read("division_facturas")
    require_valid_split(prepared, split_df)
    training_set = TrainingSet(with_split(prepared, split_df).filter(TRAIN))
    _save_preprocessing(release, training_set.preprocessing)
    release.document("class_weights", training_set.class_weights)
    split_counts = summarise(
        split_df, "conjunto", invoices="count(*)", snapshots="sum(n_filas)"
    ).collect()
    return {"seed": SEED, "split": [row.asDict() for row in sorted(split_counts)]}


def _write_client_base(prepared: DataFrame, release: Release) -> dict:
    release.replace(client_features=client_features(prepared))
    return {"clients": release.read("client_features").count()}


def _write_column_summary(prepared: DataFrame, release: Release) -> dict:
    column_profiles = sorted(profile_columns(prepared).collect())
    release.document(
        "column_summary",
        [
            profile.asDict() | {"rol": _COLUMN_ROLES.get(profile.columna, "redundant")}
            for profile in column_profiles
        ],
    )
    return {"rows": column_profiles[0].filas, "columns": len(column_profiles)}
