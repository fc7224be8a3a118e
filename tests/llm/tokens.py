"""Reference tokenization that encodes one full text at a time."""

import os
from functools import cache

from tokenizers import Tokenizer


@cache
def plain_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text: str | None) -> list[int]:
    return plain_tokenizer().encode(text or "", add_special_tokens=False).ids
