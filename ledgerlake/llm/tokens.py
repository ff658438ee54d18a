"""Token ids as a tokenizer file defines them."""

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

_LOADED: dict[str, Callable[[list[str]], list[np.ndarray]]] = {}

#: How byte-level vocabularies cut a text before merging bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoder(path: str) -> Callable[[list[str]], list[np.ndarray]]:
    """A function from texts to their ids (uint32), kept for the life of the process.

    `.model` files are read by sentencepiece, `.json` files by tokenizers;
    no begin, end or other special token is added, and special strings that
    stand in a text count as the library's default has them.  A plain
    byte-level vocabulary is run by tiktoken, which gives the same ids in
    about an eighth of the time.  A vocabulary that ignores blanks meets each
    distinct word once.
    """
    if path not in _LOADED:
        _LOADED[path] = _sentencepiece(path) if path.endswith(".model") else _tokenizers(path)
    return _LOADED[path]


def _sentencepiece(path: str):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return lambda texts: [np.array(ids, dtype=np.uint32) for ids in model.encode(texts, num_threads=1)]


def _tokenizers(path: str):
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if _is_plain_byte_level(spec):
        import tiktoken

        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in piece): i for piece, i in _merged(spec).items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        encoding = tiktoken.Encoding(path, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        return lambda texts: [encoding.encode_to_numpy(t, allowed_special="all") for t in texts]
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()

    def encode(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=np.uint32) for e in model.encode_batch(texts, add_special_tokens=False)]

    return _ByWord(spec, path, encode) if _is_word_end_level(spec) else encode


#: The normaliser and the cutting pattern of vocabularies that lower the case, drop blanks and mark word ends.
WORD_END_NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"


def _is_word_end_level(spec: dict) -> bool:
    """Whether blanks only part words, and ids follow the order of merges: bytes, bytes that end a word, the merged."""
    model, cut = spec["model"], (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    if model.get("type") != "BPE" or model.get("end_of_word_suffix") != WORD_END or model.get("dropout") or model.get("continuing_subword_prefix"):
        return False
    if (spec.get("normalizer") or {}).get("normalizers") != WORD_END_NORMALIZERS or spec.get("post_processor"):
        return False
    if cut[0].get("pattern") != {"Regex": WORD_END_PATTERN} or not cut[0].get("invert") or cut[0].get("behavior") != "Removed":
        return False
    if [c["type"] for c in cut[1:]] != ["ByteLevel"] or cut[1].get("add_prefix_space") or cut[1].get("use_regex"):
        return False
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        return False
    merges = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    ids = [model["vocab"][m] for m in merges]
    return ids == list(range(512, 512 + len(ids)))


class _ByWord:
    """Encodes texts word by word, each distinct word once for as long as it is remembered.

    Words of Latin letters, digits and common signs are cut and merged by
    tiktoken, to which a word end is one more byte (0) that merges first.  All
    other words go to `encode`.
    """

    REMEMBERED = 1 << 20
    FAST = re.compile("[!-~\u00a1-\u024f\n]*")

    def __init__(self, spec: dict, path: str, encode: Callable[[list[str]], list[np.ndarray]]):
        import tiktoken

        letters, special = _byte_letters(), {t["content"] for t in spec["added_tokens"]}
        ranks = {}
        for piece, i in spec["model"]["vocab"].items():
            if piece not in special:
                ends = piece.endswith(WORD_END) and piece != WORD_END
                ranks[bytes(letters[c] for c in (piece[: -len(WORD_END)] if ends else piece)) + b"\0" * ends] = i
        self.merge = tiktoken.Encoding(path, pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
        self.parted = ranks[b"\x01\0"]
        self.encode, self.special = encode, special
        self.cut = regex.compile(WORD_END_PATTERN)
        self.known: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        if len(self.known) + len(words) > self.REMEMBERED:
            self.known.clear()
        fast = [w for w in words if self.FAST.fullmatch(w) and not ("<|" in w and any(s in w for s in self.special))]
        lowered = "\n".join([*fast, ""]).lower()
        ids = self.merge.encode_to_numpy(self.cut.sub(r"\g<0>\0", lowered).replace("\n", "\x01\0"), disallowed_special=()).astype(np.uint32)
        data, begin = ids.tobytes(), 0
        for word, end in zip(fast, (np.flatnonzero(ids == self.parted) * 4).tolist()):
            self.known[word] = data[begin:end]
            begin = end + 4
        others = [w for w in words if w not in self.known]
        self.known.update((w, ids.tobytes()) for w, ids in zip(others, self.encode(others)))

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        words = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, distinct))
        new = [w for w, own in zip(distinct, ids) if own is None]
        if new:
            self.learn(new)
            ids = [self.known[w] if own is None else own for w, own in zip(distinct, ids)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        pool, firsts = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(sizes) - sizes
        codes = coded.indices.to_numpy()
        ends = np.cumsum(sizes[codes])
        total = int(ends[-1]) if len(ends) else 0
        tokens = pool[np.repeat(firsts[codes] - ends + sizes[codes], sizes[codes]) + np.arange(total)]
        bounds = np.concatenate(([0], ends))[words.offsets.to_numpy()]
        return [tokens[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def _merged(spec: dict) -> dict[str, int]:
    special = {t["content"] for t in spec["added_tokens"]}
    return {piece: i for piece, i in spec["model"]["vocab"].items() if piece not in special}


def _is_plain_byte_level(spec: dict) -> bool:
    """Whether ids follow the order of merges and nothing but the usual cutting happens before and after them."""
    model, cut = spec["model"], spec.get("pre_tokenizer") or {}
    if model.get("type") != "BPE" or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True):
        return False
    if spec.get("normalizer") or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")):
        return False
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        return False
    merges = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    ids = [model["vocab"][m] for m in merges]
    return len(_merged(spec)) == 256 + len(ids) and ids == sorted(ids) and min(ids, default=256) == 256


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies: itself, or the next from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
