"""Save and load Katz models, so a trained model can be reused across scoring jobs.

A model directory contains a Parquet table for the vocabulary and for each higher order, plus a JSON
metadata file with the discounts and one entry per distinct word count. The metadata is written last,
so partial output from an interrupted job cannot be mistaken for a complete model.
"""

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from yieldlab.llm.blocks import Blocks, SizingSettings
from yieldlab.llm.katz import Discounts, KatzModel, NgramPartitioner, Unigrams
from yieldlab.llm.stores import write_table
from yieldlab.sources.files import Location, escape_glob

_METADATA_FILE = "model.json"


def save_model(model: KatzModel, path: str) -> None:
    """Write a model to a new directory. Raise ``FileExistsError`` if the path already exists."""
    model_dir = Location(model.vocabulary.rows.sparkSession, path)
    if model_dir.exists():
        raise FileExistsError(path)
    tables = []
    for order, table in enumerate((model.vocabulary, *model.tables), 1):
        name, layout = f"order-{order}", [
            np.dtype(dtype).name for dtype in table.layout
        ]
        write_table(table.rows, f"{path}/{name}")
        tables.append({"name": name, "layout": layout, "groups": table.groups})
    metadata = {
        "tables": tables,
        "sizing": asdict(model.vocabulary.sizing),
        "unigrams": {
            name: values.tolist() for name, values in vars(model.unigrams).items()
        },
        "parts": model.partitioning.parts,
        "discounts": [discounts.ratios.tolist() for discounts in model.discounts],
    }
    (model_dir / _METADATA_FILE).write_text(json.dumps(metadata))


def load_model(spark: SparkSession, path: str) -> KatzModel:
    """Load a model written by ``save_model``, regardless of the current session's configuration."""
    metadata_file = Location(spark, path) / _METADATA_FILE
    if not metadata_file.exists():
        raise FileNotFoundError(f"{path} holds no complete model")
    metadata = json.loads(metadata_file.read_text())

    def read_table(name: str, layout: list[str], groups: int) -> Blocks:
        df = spark.read.parquet(escape_glob(f"{path}/{name}"))
        dtypes = tuple(np.dtype(dtype).type for dtype in layout)
        return Blocks(
            df, dtypes, groups, SizingSettings(**metadata["sizing"]), is_whole=True
        )

    vocabulary, *tables = (read_table(**table) for table in metadata["tables"])
    unigrams = Unigrams(
        **{name: np.array(values) for name, values in metadata["unigrams"].items()}
    )
    discounts = tuple(Discounts(np.array(ratios)) for ratios in metadata["discounts"])
    return KatzModel(
        vocabulary,
        NgramPartitioner(unigrams, metadata["parts"]),
        tuple(tables),
        discounts,
    )
