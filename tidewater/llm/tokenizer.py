"""Byte-level BPE vocabularies, read once by the caller and sent to the tasks."""

import json
import os

import regex
import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


LONG_BLANK = regex.compile(r"\p{White_Space}{100000,}")


def default_vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_of_symbol():
    """The printable symbol that stands for each byte in a byte-level vocabulary: printable
    Latin-1 bytes stand for themselves, the others follow from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def read_vocabulary(path):
    """(token bytes -> id, special text -> id) of a byte-level BPE file in JSON. Merges are
    applied in the order of their ids, so the ids are the ranks."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"] if t["special"]}
    symbols = byte_of_symbol()
    ranks = {bytes(symbols[c] for c in token): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    return ranks, special


def build_encoder(vocabulary):
    ranks, special = vocabulary
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


def encode(encoder, text):
    """Ids of a text; the strings of special tokens inside it become their ids."""
    blank = LONG_BLANK.search(text) if len(text) >= 100_000 else None
    if blank:  # too long for the pattern's engine; all but its last character are one piece
        a, b = blank.start(), blank.end() - (blank.end() < len(text))
        return encode(encoder, text[:a]) + encoder._encode_single_piece(text[a:b]) + encode(encoder, text[b:])
    if any(s in text for s in encoder.special_tokens_set):
        return encoder.encode(text, allowed_special="all")
    return encoder.encode_ordinary(text)
