"""A small synthetic rentals dataset with a learnable target and edge-case rows."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from foldcast.learners.search import Effort

# Minimal hyperparameter search budget that still exercises every training step.
FAST_EFFORT = Effort(
    tree_trials=2,
    tree_folds=2,
    max_trees=3,
    bag_trials=2,
    kfold_trials=3,
    network_trials=3,
    max_epochs=8,
    batch_size=64,
)


def write_rentals_dataset(output_dir: Path, n_rows: int = 3000) -> str:
    """Write the ``rentals`` Parquet tables to ``output_dir`` and return its path."""
    rng = np.random.default_rng(7)
    row_index = np.arange(n_rows)
    row_id = row_index * 13 - 900
    fold = np.array(["1", "2", "10"])[row_index % 3]
    split = np.where(row_index % 10 == 0, "test", "train")
    size = rng.uniform(20, 120, n_rows)
    city = rng.integers(3, size=n_rows)
    has_lift = row_index % 2 == 0
    target = (
        1e6 + 10 * size + 300 * (city == 1) + 80 * has_lift + rng.normal(0, 30, n_rows)
    )

    dirty_indices = rng.choice(n_rows, 40, replace=False)
    size[dirty_indices[:10]], size[dirty_indices[10:14]] = np.nan, [
        np.inf,
        -np.inf,
        1e300,
        -1e300,
    ]
    target[dirty_indices[20:26]] = [np.nan, np.inf, -np.inf] * 2
    city_codes = np.array(["07", "7", "10"], object)[city]
    city_codes[dirty_indices[26:32]], city_codes[0] = None, "seen in test only"
    features = {
        "row_id": row_id,
        "fold": fold,
        "split": split,
        "size_(m2)": size,
        "city.code": city_codes,
        "lift": pa.array(has_lift, mask=np.isin(row_index, dirty_indices[32:])),
        "floor": pa.array(rng.integers(5, size=n_rows), pa.int32()),
        "listed": pa.array(
            rng.integers(10**15, 2 * 10**15, n_rows), pa.timestamp("us")
        ),
        "currency": ["ZQK"] * n_rows,
        "never": pa.nulls(n_rows, pa.float64()),
    }
    targets = {
        "row_id": row_id,
        "dataset": ["rentals"] * n_rows,
        "fold": fold,
        "split": split,
    }
    pq.write_table(pa.table(features), output_dir / "rentals_features.parquet")
    pq.write_table(
        pa.table({**targets, "target": target}), output_dir / "fold_targets.parquet"
    )
    weights = rng.normal(0, 0.5, (600, len(features) - 3)).tolist()
    model_params = {
        "layer": np.arange(600) // 50,
        "key_weights": weights,
        "query_weights": weights,
    }
    pq.write_table(
        pa.table({**model_params, "gain": [1.3] * 600}),
        output_dir / "context_model.parquet",
    )
    return str(output_dir)
