"""Tasks of the corpus operators run where the package is not installed."""

import os
import subprocess
import sys

from pyspark import cloudpickle

from quayside.llm import batches, phrases, token_counts, token_files, whitening
from quayside.llm.near_duplicates import ngram_sets

#: Runs pickled functions in a process that can't import the package.
CHILD = """
import pickle, sys
sys.path = [p for p in sys.path if not p or 'site-packages' in p or 'lib' in p]
try:
    import quayside
except ImportError:
    pass
else:
    raise SystemExit('the package is there')
for function, arguments in pickle.load(sys.stdin.buffer):
    function(*arguments)
"""


def hashed(text):
    return batches.find_words([text]).hashes()


def test_functions_bring_all_they_need(tmp_path):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    rules = phrases.PhraseRules(bitmap_bits=15)
    calls = [(hashed, (b"made up words",)), (ngram_sets, ([b"a b c d e f"], 5)), (token_files.pack, (batches.NOT_SPACE * 1, 3)),
             (phrases._counted(phrases.Bitmaps(rules), phrases.Bitmaps(rules), True, rules), (iter([]),)),
             (whitening.polar_factor, (batches.NOT_SPACE[:1, None] * 1.0,))]
    script = tmp_path / "child.py"
    script.write_text(CHILD)
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, str(script)], input=cloudpickle.dumps(calls), capture_output=True, cwd=tmp_path, env=environment)
    assert done.returncode == 0, done.stderr.decode()


def test_a_tokenizer_is_built_once_in_a_process(monkeypatch):
    built = []
    monkeypatch.setattr(token_counts, "Tokenizer", lambda *settings: built.append(settings) or len(built))
    # Every task gets its own copy of the function.
    for copy in [cloudpickle.loads(cloudpickle.dumps(token_counts.tokenizer)) for _ in range(3)]:
        copy.__globals__["Tokenizer"] = token_counts.Tokenizer
        assert copy(b"made up ranks", "x") == 1
    assert len(built) == 1
