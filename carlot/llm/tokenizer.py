"""Public tokenizer files, as the operators need them inside tasks."""

from __future__ import annotations

import json
import os
import re

# How byte-level BPE splits a text into words, and white space as it means it.
WHITE = r"\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
WORDS = rf"{CONTRACTIONS}| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level
    vocabulary: itself where it is printable, else the next from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelBpe:
    """A byte-level BPE vocabulary (a ``tokenizers`` .json file), read on the
    driver and small enough to travel with a job."""

    def __init__(self, content: str):
        spec = json.loads(content)
        if not is_byte_level(spec):
            raise ValueError("not a plain byte-level BPE tokenizer")
        letters = byte_letters()
        self.content = content
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}

    @classmethod
    def read(cls, path: str) -> ByteLevelBpe:
        with open(path, encoding="utf-8") as f:
            return cls(f.read())

    def pieces(self) -> list[bytes]:
        """The bytes each id stands for, by id."""
        known = {i: piece for piece, i in self.ranks.items()} | {i: s.encode() for s, i in self.special.items()}
        return [known.get(i, b"") for i in range(max(known) + 1)]

    def whole_text_pattern(self) -> str:
        """Texts to encode in one piece: those with a special token, or with
        characters newer than the Unicode tables that split them."""
        return "|".join([r"\p{Cn}", *map(_quoted, self.special)])

    def fast(self):
        """The same encoding by the faster of the two libraries."""
        import tiktoken
        return tiktoken.Encoding("bpe", pat_str=WORDS, mergeable_ranks=self.ranks, special_tokens=self.special)


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9_])", r"\\\1", text)


def is_byte_level(spec: dict) -> bool:
    """Whether ids follow from the bytes alone, with the usual word split and no normalisation."""
    pre, model = spec.get("pre_tokenizer") or {}, spec.get("model") or {}
    plain = pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space") and not spec.get("normalizer")
    if not plain or model.get("type") != "BPE" or model.get("ignore_merges") or model.get("dropout"):
        return False
    vocab, merged = model["vocab"], ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    ids = [vocab[m] for m in merged]
    return ids == sorted(ids) and all(not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in spec["added_tokens"])


def token_counter(name: str, content: bytes):
    """A function from a list of texts to their token counts, without added
    tokens, truncation or padding; ``name`` tells the kind of file by its end."""
    if name.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    text = content.decode("utf-8")
    count = _library_counter(text)
    if not is_byte_level(json.loads(text)):
        return count
    encoding = ByteLevelBpe(text).fast()

    def count_one(t: str) -> int:
        try:
            return len(encoding.encode(t, allowed_special="all"))
        except ValueError:  # a run of blanks too long for the faster library's pattern search
            return count([t])[0]
    return lambda texts: list(map(count_one, texts))


def _library_counter(content: str):
    from tokenizers import Tokenizer
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
