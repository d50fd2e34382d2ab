"""Classification jobs scored by an entailment model.

They are the same jobs as in ``classification`` with ``EntailmentScorer``
in place of the keyword stand-in. ``factory`` builds the model function on
each Python worker (for example ``OnnxEntailmentModel(model, tokenizer)``);
by default the model is the one stored in the table ``nli_model``.
"""

from __future__ import annotations

import base64
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import classify as K
from quayside.operators.entailment import EntailmentScorer, OnnxEntailmentModel
from quayside.plans.classification import _documents, classify_catalogue_at
from quayside.plans.common import RUN_TS, load, stop_words, taxonomy, working_copy
from quayside.sources.tables import table_path


def stored_model(spark: SparkSession, base_dir: str) -> OnnxEntailmentModel:
    """The entailment model whose two files the table ``nli_model`` holds."""
    files = {r["file_name"]: base64.b64decode(r["content"]) for r in load(spark, base_dir, "nli_model").collect()}
    return OnnxEntailmentModel(files["model.onnx"], files["tokenizer.json"])


def zero_shot_label_logits(spark: SparkSession, base_dir: str, factory=None) -> DataFrame:
    """``url, label_idx, logit``: entailment logit of each label hypothesis per classifiable text."""
    tax = taxonomy(spark, base_dir)
    scorer = EntailmentScorer(tax, factory or stored_model(spark, base_dir))
    docs = _documents(spark, base_dir).where(~K.is_gated(F.col("summary")))
    staged = K.with_logits(docs, F.col("summary"), scorer)
    return K._explode_per_label(staged, "url", tax, logit="_logits")


def classify_texts_zero_shot(spark: SparkSession, base_dir: str, factory=None) -> DataFrame:
    """Label, score, margin, accepted label and flag of every cached text, scored by the model."""
    tax = taxonomy(spark, base_dir)
    out = K.classify(_documents(spark, base_dir), "summary", tax, scorer=EntailmentScorer(tax, factory or stored_model(spark, base_dir)))
    return out.select("url", "label", "score", "margin", "final_label", "review_flag")


def _catalogue_run(spark: SparkSession, base_dir: str, factory, reduced: bool,
                   run_ts: datetime = RUN_TS) -> DataFrame:
    tax = taxonomy(spark, base_dir)
    cache_path = working_copy(spark, base_dir, "summary_cache", "zero-shot")
    output = cache_path.rsplit("/", 1)[0] + "/classified.parquet"
    return classify_catalogue_at(spark, table_path(base_dir, "catalogue"), cache_path,
                                 load(spark, base_dir, "publication_pages"), tax, output, run_ts,
                                 stop=stop_words(spark, base_dir) if reduced else None,
                                 scorer=EntailmentScorer(tax, factory or stored_model(spark, base_dir)))


def classify_catalogue_zero_shot(spark: SparkSession, base_dir: str, factory=None) -> DataFrame:
    """The classified catalogue of one run scored by the model."""
    return _catalogue_run(spark, base_dir, factory, reduced=False)


def classify_catalogue_reduced_zero_shot(spark: SparkSession, base_dir: str, factory=None) -> DataFrame:
    """The classified catalogue of one run on MMR-reduced text, scored by the model."""
    return _catalogue_run(spark, base_dir, factory, reduced=True)
