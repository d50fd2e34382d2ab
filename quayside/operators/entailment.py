"""Zero-shot scoring with an entailment (natural-language-inference) model.

Each text is the premise; each label gives one hypothesis from a template.
The model's entailment logit of every (premise, hypothesis) pair, in label
order, is the text's logit array, and the classifier's softmax over labels
turns it into single-label scores (Yin, Hay and Roth, EMNLP 2019).

Inference runs in an Arrow-batched pandas UDF: a batch of texts becomes
texts x labels pairs, scored in fixed-size chunks by a model loaded once per
Python worker. Null texts (those the classifier gates as too short) are
skipped. The model is supplied by the user as a picklable factory; an
adapter for an exported ONNX model with a ``tokenizers`` tokenizer is
included.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.operators.classify import HYPOTHESIS_TEMPLATE, Taxonomy
from quayside.workers import once_per_worker


class EntailmentScorer:
    """Scorer over a model ``fn(premises, hypotheses) -> entailment logits``.

    ``factory`` is called once per Python worker to build that function;
    ``pairs_per_call`` bounds how many pairs one model call sees.
    """

    def __init__(self, taxonomy: Taxonomy, factory, template: str = HYPOTHESIS_TEMPLATE,
                 pairs_per_call: int = 64):
        self.hypotheses = tuple(template.replace("{}", label) for label in taxonomy.labels)
        self.factory = factory
        # The factory with all its settings identifies the model.
        self.model_key = hashlib.sha256(cloudpickle.dumps(factory)).hexdigest()
        self.pairs_per_call = pairs_per_call

    def prepare(self, text: Column) -> Column:
        return text

    def logits(self, text: Column) -> Column:
        hypotheses, factory, chunk = self.hypotheses, self.factory, self.pairs_per_call
        key = self.model_key

        @F.pandas_udf(T.ArrayType(T.DoubleType()))
        def entail(texts: pd.Series) -> pd.Series:
            model = once_per_worker(key, factory)
            keep = [i for i, t in enumerate(texts) if isinstance(t, str)]
            n_labels = len(hypotheses)
            premises = [texts.iloc[i] for i in keep for _ in range(n_labels)]
            hyps = [h for _ in keep for h in hypotheses]
            scores = np.empty(len(premises))
            for start in range(0, len(premises), chunk):
                stop = start + chunk
                scores[start:stop] = np.asarray(model(premises[start:stop], hyps[start:stop]), dtype=float)
            out = [None] * len(texts)
            for row, i in enumerate(keep):
                out[i] = scores[row * n_labels:(row + 1) * n_labels].tolist()
            return pd.Series(out, dtype=object)

        # Non-deterministic so that Catalyst never duplicates or re-evaluates the model call.
        return entail.asNondeterministic()(text)


class OnnxEntailmentModel:
    """Factory for an exported NLI model run with ONNX Runtime.

    ``model``: an ONNX graph taking ``input_ids`` and ``attention_mask``
    (int64, batch x length) and returning logits (batch x classes), as bytes or
    as a path that every worker can read. ``tokenizer``: a ``tokenizers`` JSON
    file, as bytes or path. Only the premise is truncated, to ``max_length``
    tokens for the pair. ``entailment_index`` selects the entailment class.
    """

    def __init__(self, model: str | bytes, tokenizer: str | bytes, entailment_index: int = 2,
                 max_length: int = 1024, threads: int = 1, padding: str = "<pad>"):
        self.model = model
        self.tokenizer = tokenizer
        self.entailment_index = entailment_index
        self.max_length = max_length
        self.threads = threads
        self.padding = padding

    def __call__(self):
        import onnxruntime as ort
        from tokenizers import Tokenizer

        read = Tokenizer.from_buffer if isinstance(self.tokenizer, bytes) else Tokenizer.from_file
        tokenizer = read(self.tokenizer)
        tokenizer.enable_truncation(self.max_length, strategy="only_first")
        tokenizer.enable_padding(pad_id=tokenizer.token_to_id(self.padding) or 0, pad_token=self.padding)
        options = ort.SessionOptions()
        options.intra_op_num_threads = self.threads
        session = ort.InferenceSession(self.model, options, providers=["CPUExecutionProvider"])
        names = {i.name for i in session.get_inputs()}
        index = self.entailment_index

        def score(premises, hypotheses):
            enc = tokenizer.encode_batch(list(zip(premises, hypotheses)))
            feeds = {"input_ids": np.array([e.ids for e in enc], dtype=np.int64),
                     "attention_mask": np.array([e.attention_mask for e in enc], dtype=np.int64)}
            logits = session.run(None, {k: v for k, v in feeds.items() if k in names})[0]
            return logits[:, index]

        return score
