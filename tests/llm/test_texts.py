"""Test Python task serialization and text chunking."""

import subprocess
import sys

import pyarrow as pa
from pyspark import cloudpickle

from pledgecast.llm import texts
from pledgecast.llm.main_text import article_text


def test_pickled_function_runs_when_package_is_not_importable(tmp_path):
    script = (
        "import pickle, sys; sys.modules['pledgecast'] = None; "
        "print(pickle.load(sys.stdin.buffer)('<p>Hello'))"
    )
    pickled = cloudpickle.dumps(article_text)
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path
    )
    assert stdout.strip() == b"Hello"


def test_blocks_preserve_text_boundaries():
    batch = pa.array(["ab", "", "cd", "a long one", "e", "f"])
    blocks = [block.to_pylist() for block in texts.blocks(batch, 4)]
    assert blocks == [["ab", "", "cd"], ["a long one"], ["e", "f"]]
    assert not list(texts.blocks(batch[:0], 4))


def test_split_passages_preserves_content_and_word_boundaries():
    text = b"one two  three\nunbreakable x "
    assert list(texts.split_passages(text, 5)) == [
        b"one two",
        b"  three",
        b"\nunbreakable",
        b" x ",
    ]
