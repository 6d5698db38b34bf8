"""Tests for train/test split validation and data quality checks during preparation."""

import pandas as pd
import pytest
from dunlin.errors import DataQualityError
from dunlin.features.predictors import LAST_RESULT_COLUMN, NUMERIC_PREDICTORS
from dunlin.models.preprocessing import Preprocessing
from dunlin.operators.splits import require_valid_split
from dunlin.plans.features.training import feature_table_build
from dunlin.plans.preparation.predictors import (
    minority_augmentation,
    training_data_preparation,
)
from dunlin.sources.tables import read_table, read_tables
from tests.support import create_dataset, read_rows


def test_rejects_invalid_split(spark, larger_sample):
    with pytest.raises(DataQualityError, match="unsound"):
        require_valid_split(
            *read_tables(spark, larger_sample, "features_ml", "division_facturas")
        )


def test_max_categories_can_be_raised(spark):
    numeric_exprs = (f"double(id % 2) AS {name}" for name in NUMERIC_PREDICTORS)
    train_df = spark.range(501).selectExpr(
        *numeric_exprs, f"concat('cod_', id) AS {LAST_RESULT_COLUMN}"
    )
    with pytest.raises(DataQualityError, match="more than 500"):
        Preprocessing.fit(train_df)
    assert len(Preprocessing.fit(train_df, max_categories=501).categories) == 501


def test_feature_table_build_rejects_duplicate_ids(spark, sample, tmp_path):
    with pytest.raises(DataQualityError, match="repeated in gestiones"):
        feature_table_build(
            spark,
            create_dataset(
                tmp_path, sample, gestiones=read_rows(sample, "gestiones") * 2
            ),
        )
