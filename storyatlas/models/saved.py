"""Save and load vocabularies and topic models so that later batch and streaming jobs score consistently."""

from storyatlas.models.factors import choose_factor_storage
from storyatlas.models.solvers import Lda, Nmf
from storyatlas.models.topics import TopicModel
from storyatlas.operators.terms import Vocabulary
from storyatlas.sources.store import Dataset, Store

CORPUS = Dataset("corpus", "articles bigint, uses bigint, size bigint")
VOCABULARY = Dataset("vocabulary", "term string, df bigint, idf double")
MODEL = Dataset("model", "kind string, topics int, passes int, explained double")
FACTORS = Dataset("factors", "term string, factors array<double>")


def _build_vocabulary_frames(store: Store, vocabulary: Vocabulary) -> dict:
    """Map each vocabulary dataset to its DataFrame, preserving any extra columns in the terms table."""
    return {
        Dataset(VOCABULARY.name, vocabulary.terms.schema.toDDL()): vocabulary.terms,
        CORPUS: CORPUS.single_row(
            store.spark, vocabulary.articles, vocabulary.uses, vocabulary.size
        ),
    }


def save_vocabulary(store: Store, vocabulary: Vocabulary) -> None:
    """Overwrite the store with a vocabulary and its corpus statistics."""
    store.replace(_build_vocabulary_frames(store, vocabulary))


def load_vocabulary(store: Store) -> Vocabulary:
    """Load a vocabulary saved on its own or with a topic model."""
    corpus_stats = store.read(CORPUS).first()
    if corpus_stats is None:
        raise FileNotFoundError(f"No vocabulary has been saved in {store.path}.")
    return Vocabulary(store.read(VOCABULARY), *corpus_stats)


def save_topic_model(store: Store, model: TopicModel, vocabulary: Vocabulary) -> None:
    """Overwrite the store with a model and the vocabulary it was fitted on."""
    solver = model.factors.solver
    metadata_df = MODEL.single_row(
        store.spark, solver.name, solver.topics, model.passes, model.explained
    )
    store.replace(
        {
            **_build_vocabulary_frames(store, vocabulary),
            MODEL: metadata_df,
            FACTORS: model.factors.table(),
        }
    )


def load_topic_model(store: Store) -> TopicModel:
    """Load a model written by :func:`save_topic_model`."""
    metadata = store.read(MODEL).first()
    if metadata is None:
        raise FileNotFoundError(f"No topic model has been saved in {store.path}.")
    solver = {Lda.name: Lda, Nmf.name: Nmf}[metadata.kind](metadata.topics)
    factors = choose_factor_storage(store.read(FACTORS), solver, load_vocabulary(store))
    return TopicModel(factors, metadata.passes, metadata.explained)
