import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from storyatlas.llm import language, saved
from storyatlas.llm.permutation_index import PermutationIndex
from storyatlas.llm.sharding import Layout, ShardFile
from storyatlas.sources.store import Store
from tests.support import make_df

# Synthetic training sentences.
LABELLED = [("de", "der hund und der hund"), ("en", "the dog and the cat and the dog")]


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "saved"))


@pytest.mark.parametrize(
    "load", [saved.load_language_model, saved.load_index, saved.load_layout]
)
def test_loading_from_empty_store_raises(store, load):
    with pytest.raises(FileNotFoundError):
        load(store)


def test_loaded_model_predictions_match_fitted_model(spark, store):
    fitted_model = language.fit(make_df(spark, "lang string, text string", LABELLED))
    saved.save_language_model(store, fitted_model)
    texts = pa.array([["der", "hunde"], ["the", "cats", "und"], ["zzz"] * 40, []])
    assert saved.load_language_model(store).start_kernel()(
        texts
    ) == fitted_model.start_kernel()(texts)


def test_empty_model_and_index_round_trip(spark, store):
    saved.save_language_model(
        store, language.fit(make_df(spark, "lang string, text string", []))
    )
    assert saved.load_language_model(store).languages == []
    vectors = make_df(spark, "vec_id bigint, embedding array<double>", [(0, [1.0])])
    saved.save_index(store, PermutationIndex.build(vectors.limit(0)))
    assert saved.load_index(store).search(vectors).collect() == []


@pytest.mark.parametrize(
    "files", [[], [ShardFile(0, "file:/b%20c", 5), ShardFile(0, "file:/a", 2**40)]]
)
def test_layout_round_trip_preserves_schema_and_file_order(store, files):
    layout = Layout(StructType.fromDDL("`odd name.x` array<int>, text string"), files)
    saved.save_layout(store, layout)
    assert saved.load_layout(store) == layout
