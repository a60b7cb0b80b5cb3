"""Persist language models, vector indexes, line indexes and shard layouts for reuse by later jobs.

Each ``save`` function atomically replaces the contents of its store. Each ``load`` function raises
``FileNotFoundError`` if nothing has been saved there.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storyatlas.llm.batches import to_list_array, flatten_list_array
from storyatlas.llm.language import LanguageModel
from storyatlas.llm.line_index import LineIndex, IndexRun
from storyatlas.llm.permutation_index import SEGMENT_SCHEMA, PermutationIndex, Pivots
from storyatlas.llm.sharding import Layout, ShardFile
from storyatlas.sources.store import Dataset, FileFormat, Store

LANGUAGES = Dataset(
    "languages",
    "languages array<string>, recurrence array<double>, orders int, texts int",
)
FEATURES = Dataset(
    "features",
    "gram_order int, feature string, log_frequencies array<float>, seen array<boolean>",
)
INDEX = Dataset(
    "index",
    "points array<double>, shape array<int>, depth int, cells array<bigint>, segment_rows bigint",
)
# Each row is megabytes in size, and Parquet would otherwise buffer 100 rows before its first size check.
SEGMENTS = Dataset(
    "segments", SEGMENT_SCHEMA, FileFormat("parquet", {"maxRecordsPerFile": "8"})
)
LAYOUT_SCHEMA = Dataset("columns", "ddl string")
MANIFEST = Dataset("files", "position bigint, shard int, uri string, rows bigint")
_RUN_LIST_TYPE = "array<struct<path: string, batches: bigint>>"
RUNS = Dataset(
    "runs",
    f"folder string, buckets int, period int, runs {_RUN_LIST_TYPE}, tallies {_RUN_LIST_TYPE}",
)


def save_language_model(store: Store, model: LanguageModel) -> None:
    """Write the ``languages`` metadata and per-language ``features`` log frequencies. Only words have ``seen`` set."""
    feature_counts = [len(features) for features in model.features]
    seen = _matrix_to_list_array(model.seen_words)
    features = _create_dataframe(
        store,
        FEATURES,
        np.repeat(np.arange(len(feature_counts), dtype=np.int32), feature_counts),
        pa.concat_arrays(model.features),
        _matrix_to_list_array(np.concatenate(model.log_frequencies)),
        pa.concat_arrays([seen, pa.nulls(sum(feature_counts) - len(seen), seen.type)]),
    )
    metadata = (
        model.languages,
        model.recurrence,
        len(feature_counts),
        model.texts_per_language,
    )
    languages = _create_dataframe(store, LANGUAGES, *([value] for value in metadata))
    store.replace({LANGUAGES: languages, FEATURES: features})


def load_language_model(store: Store) -> LanguageModel:
    """Load the model saved by :func:`save_language_model` onto the driver. Its size was bounded at fit time."""
    languages, recurrence, num_orders, texts_per_language = _read_single_row(
        store, LANGUAGES
    )
    features = store.read(FEATURES).toArrow()
    features_by_order = [
        features.filter(pc.field("gram_order") == order) for order in range(num_orders)
    ]
    return LanguageModel(
        languages,
        [
            table["feature"].cast(pa.string()).combine_chunks()
            for table in features_by_order
        ],
        [
            _list_array_to_matrix(table["log_frequencies"], len(languages))
            for table in features_by_order
        ],
        _list_array_to_matrix(features_by_order[0]["seen"], len(languages)),
        np.array(recurrence),
        texts_per_language,
    )


def save_index(store: Store, index: PermutationIndex) -> None:
    """Write ``segments`` directly from the executors, and the pivots to the single-row ``index`` dataset."""
    points = index.pivots.points
    metadata = (
        points.ravel(),
        points.shape,
        index.pivots.depth,
        index.cell_offsets,
        index.segment_rows,
    )
    store.replace(
        {
            INDEX: _create_dataframe(store, INDEX, *([value] for value in metadata)),
            SEGMENTS: index.segments,
        }
    )


def load_index(store: Store) -> PermutationIndex:
    """Load the index saved by :func:`save_index`. Segments are read lazily by search tasks."""
    points, shape, depth, cell_offsets, segment_rows = _read_single_row(store, INDEX)
    pivots = Pivots(np.reshape(points, shape), depth)
    return PermutationIndex(
        pivots, store.read(SEGMENTS), np.array(cell_offsets), segment_rows
    )


def save_layout(store: Store, layout: Layout) -> None:
    """Write the schema and the ``files`` manifest, which lists each shard's files in order for any reader."""
    columns = (
        [file[i] for file in layout.files] for i in range(len(ShardFile._fields))
    )
    manifest = _create_dataframe(
        store, MANIFEST, np.arange(len(layout.files)), *columns
    )
    store.replace(
        {
            LAYOUT_SCHEMA: LAYOUT_SCHEMA.single_row(store.spark, layout.schema.toDDL()),
            MANIFEST: manifest,
        }
    )


def load_layout(store: Store) -> Layout:
    """Load the layout saved by :func:`save_layout`."""
    schema = StructType.fromDDL(_read_single_row(store, LAYOUT_SCHEMA).ddl)
    return Layout(
        schema,
        [ShardFile(*fields) for _, *fields in sorted(store.read(MANIFEST).collect())],
    )


def save_line_index(store: Store, index: LineIndex) -> None:
    """Write the single-row ``runs`` dataset, which lists the active directories. The hashes are not copied."""
    run_lists = (
        [run._asdict() for run in runs] for runs in (index.runs, index.tallies)
    )
    metadata = index.folder, index.buckets, index.period, *run_lists
    store.replace(
        {RUNS: _create_dataframe(store, RUNS, *([value] for value in metadata))}
    )


def load_line_index(store: Store) -> LineIndex:
    """Load the index saved by :func:`save_line_index`."""
    folder, buckets, period, *run_lists = _read_single_row(store, RUNS)
    return LineIndex(
        store.spark,
        folder,
        buckets,
        period,
        *(tuple(IndexRun(*run) for run in runs) for runs in run_lists),
    )


def _create_dataframe(store: Store, dataset: Dataset, *columns: object) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(dataset.schema))
    return store.spark.createDataFrame(
        pa.table(dict(zip(schema.names, columns, strict=True)), schema)
    )


def _read_single_row(store: Store, dataset: Dataset) -> Row:
    if (row := store.read(dataset).first()) is None:
        raise FileNotFoundError(f"Nothing has been saved in {store.path}.")
    return row


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _list_array_to_matrix(rows: pa.ChunkedArray, width: int) -> np.ndarray:
    return flatten_list_array(rows)[0].reshape(len(rows), width)
