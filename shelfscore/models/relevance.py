"""End-to-end relevance model, bundling everything needed for scoring except the catalog."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfscore.models.forest import (
    DEFAULT_FOREST_SETTINGS,
    Forest,
    ForestSettings,
    fit_forest,
)
from shelfscore.models.word2vec import fit_shared_lexicon, build_pair_sentences
from shelfscore.operators.features import catalog_texts, pair_features
from shelfscore.operators.frames import derive_label
from shelfscore.operators.lexicon import Lexicon, VectorSpace
from shelfscore.runtime import files
from shelfscore.runtime.scratch import materialize
from shelfscore.runtime.session import create_small_df

_TEXT_SCHEMA = "vector_size int, stop_words array<string>"


@dataclass(frozen=True)
class RelevanceModel:
    """A forest and the word vectors and stop words it was trained with, which must be used together."""

    lexicon: Lexicon
    stop_words: Sequence[str]
    forest: Forest

    @classmethod
    def fit(
        cls,
        rated_pairs: DataFrame,
        descriptions: DataFrame,
        attributes: DataFrame,
        stop_words: Sequence[str],
        lexicon: Lexicon | None = None,
        settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    ) -> RelevanceModel:
        """Fit the model on rated pairs. If no ``lexicon`` is given, also train word vectors on them."""
        lexicon = lexicon or fit_shared_lexicon(
            build_pair_sentences(rated_pairs, attributes), settings.seed
        )
        space = VectorSpace.shared(lexicon)
        features = pair_features(
            rated_pairs,
            catalog_texts(descriptions, attributes, stop_words, space),
            space,
        )
        return cls(
            lexicon,
            stop_words,
            fit_forest(
                derive_label(materialize(features, "features")), settings=settings
            ),
        )

    def prepare_catalog(
        self, descriptions: DataFrame, attributes: DataFrame
    ) -> DataFrame:
        """Preprocess the catalog for ``features`` and ``score``. Materialize the result if it is reused often."""
        return catalog_texts(
            descriptions, attributes, self.stop_words, VectorSpace.shared(self.lexicon)
        )

    def features(self, pairs: DataFrame, catalog: DataFrame) -> DataFrame:
        return pair_features(pairs, catalog, VectorSpace.shared(self.lexicon))

    def score(self, pairs: DataFrame, catalog: DataFrame) -> DataFrame:
        """Return the features and ``prediction`` for each pair, without fitting anything on the pairs."""
        return self.forest.predict(self.features(pairs, catalog))

    def save(self, model_dir: str) -> None:
        """Save this model as the latest version in ``model_dir``, keeping earlier versions."""
        spark = self.forest.spark
        version_dir = files.join(
            model_dir,
            f"version-{len(files.list_names(spark, model_dir)):06d}-{uuid.uuid4().hex}",
        )
        self.forest.save(files.join(version_dir, "forest"))
        self.lexicon.save(files.join(version_dir, "word_vectors"))
        # Written last as a commit marker: a version without it is incomplete and is never loaded.
        text_config = create_small_df(
            spark, [(self.lexicon.size, list(self.stop_words))], _TEXT_SCHEMA
        )
        text_config.write.json(files.join(version_dir, "text"))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> RelevanceModel:
        """Load the latest complete version in ``model_dir``."""
        versions = list_saved_versions(spark, model_dir)
        if not versions:
            raise FileNotFoundError(f"{model_dir} holds no saved model")
        vector_size, stop_words = spark.read.json(
            files.join(versions[-1], "text"), _TEXT_SCHEMA
        ).first()
        lexicon = Lexicon.load(
            spark, files.join(versions[-1], "word_vectors"), vector_size
        )
        return cls(
            lexicon, stop_words, Forest.load(spark, files.join(versions[-1], "forest"))
        )


def list_saved_versions(spark: SparkSession, model_dir: str) -> list[str]:
    """Return the directories of the complete model versions in ``model_dir``, oldest first."""
    version_dirs = [
        files.join(model_dir, name) for name in files.list_names(spark, model_dir)
    ]
    return [
        path
        for path in version_dirs
        if files.exists(spark, files.join(path, "text", "_SUCCESS"))
    ]
