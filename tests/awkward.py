"""A small ledger of edge cases. All data is synthetic, including the corrupt strings.

The data is skewed: one client has a third of the invoices, and one invoice has a third of the contacts and requests.
Dates come from a small set so that ties are common, and many records are misdated, orphaned, duplicated or use values
that are not in the catalog.
"""

import json
import random
from datetime import UTC, date, datetime, time, timedelta
from dunlin.defaults import CUTOFF_DATE, PREVIOUS_CUTOFF_DATE
from dunlin.functions.scores import PROBABILITY_COLUMNS
from tests.support import read_rows

CLIENT_NAMES = (
    "Logística Sur",
    "LOGÍSTICA 100%_",
    "Logistica Norte",
    "Logi\N{COMBINING ACUTE ACCENT}stica",
    "Ñandú",
)


def make_edge_case_snapshots(data_dir: str, seed: int = 7) -> dict[str, list[dict]]:
    """Return the feature table at ``data_dir`` with random nulls, a constant column, and one heavily duplicated row."""
    rng = random.Random(seed)
    nullable_columns = (
        "fecha_corte",
        "target_mora",
        "monto",
        "condicion_dias",
        "dias_hasta_vence",
        "tiene_garantia",
    )
    rows = [
        row
        | {"sector_agro": 0}
        | {name: None for name in nullable_columns if rng.random() < 0.05}
        for row in read_rows(data_dir, "features_ml")
    ]
    return {"features_ml": rows + rows[:1] * (len(rows) // 2)}


def _random_timestamp(rng: random.Random, day: date) -> datetime:
    return datetime.combine(day, time(), UTC) + timedelta(
        minutes=rng.choice([0, 1, 30, 60, 91, 700, 1439])
    )


def _pick_skewed_invoice(rng: random.Random, invoices: list[dict]) -> dict:
    draw = rng.random()
    if draw < 0.03:
        return invoices[0] | {"factura_id": "F_UNKNOWN"}
    return invoices[0] if draw < 0.37 else rng.choice(invoices)


def _make_prediction(rng: random.Random, prediction_id: int, invoice: dict) -> dict:
    weights = [rng.random() ** 3 + 0.001 for _ in PROBABILITY_COLUMNS]
    if rng.random() < 0.1:
        weights[rng.randrange(4)] = max(weights)
    cutoff_date = rng.choice(
        [
            CUTOFF_DATE,
            CUTOFF_DATE,
            PREVIOUS_CUTOFF_DATE,
            invoice["fecha_emision"] + timedelta(5 * rng.randint(0, 6)),
        ]
    )
    return {
        "prediccion_id": prediction_id,
        "factura_id": invoice["factura_id"],
        "cliente_id": invoice["cliente_id"],
        "fecha_corte": cutoff_date,
        "modelo_version": rng.choice(["a"] * 40 + ["b"] * 20 + ["rare"]),
        **{
            name: weight / sum(weights)
            for name, weight in zip(PROBABILITY_COLUMNS, weights)
        },
        "created_at": _random_timestamp(rng, cutoff_date),
    }
