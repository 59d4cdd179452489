"""Tests for the memory a Python worker retains between tasks."""

import subprocess
import sys
from pathlib import Path

SCRIPT_PRELUDE = """
import mmap, os
from pathlib import Path
import numpy as np
import pyarrow as pa
from lakeloom.llm.batches import release_memory
from lakeloom.llm.tokens import Encoder
from lakeloom.llm.words import Words

def resident():
    release_memory()
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

def encode(texts):
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    Encoder(definition).encode(texts, Words.of(texts), 2)
"""


def measure_retained_mb(code: str, warmup_code: str = "") -> float:
    """Return the RSS growth in MB from running ``code`` in a subprocess, whose heap is isolated from other tests."""
    script = "\n".join(
        [
            SCRIPT_PRELUDE,
            warmup_code,
            "before = resident()",
            code,
            "print(resident() - before)",
        ]
    )
    return (
        int(
            subprocess.check_output(
                [sys.executable, "-c", script], cwd=Path(__file__).parents[2]
            )
        )
        / 1e6
    )


def test_freed_array_memory_is_released_to_os():
    assert measure_retained_mb("last = [np.ones(8192) for _ in range(1600)][-1]") < 20


def test_encoder_does_not_leak_cache_memory():
    setup_code = "words = pa.array(np.random.default_rng(0).integers(97, 123, 120_000, np.uint8).view('S10')).cast('string')"
    assert (
        measure_retained_mb(
            "for _ in range(5): encode(words)",
            f"{setup_code}\nfor _ in range(3): encode(words)",
        )
        < 10
    )
