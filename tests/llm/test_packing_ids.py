"""Token ids that packing looks up by word, against the tokenizer, on invented texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from rosterkit.llm import packing

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_ids_equal_the_tokenizers():
    own = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    ids = packing._ids(own.to_str())
    rng = random.Random(8)
    texts = ["", " ", "\n", "a", "a b\nc d", "a\n\nb", " a b", "a b ", "a \tb c", "it's\nit's <|endoftext|> b", " " * 600_000 + "a",
             "x" * 100_000, "Ωμ я “q” — … ½²Ⅷ", "\x85\x00\x1f"]
    texts += ["".join(rng.choice("ab  \n\n.,'sé中5\t\x1c ½“œ") for _ in range(rng.randrange(20))) for _ in range(20_000)]
    texts += [" ".join("".join(rng.choice("abE.'s!é5") for _ in range(rng.randrange(1, 6))) for _ in range(9))
              .replace(" ", "\n", rng.randrange(3)) for _ in range(20_000)]
    for text in texts:
        got = np.frombuffer(ids(text), "<u4").tolist()
        assert got == own.encode(text, add_special_tokens=False).ids, repr(text)
