"""A byte-level BPE vocabulary with the suffix matching and pair compatibility checks used by prefix encoding."""

import json
from pathlib import Path

# Vocabulary files encode bytes as characters: printable bytes map to themselves, the rest to code points from 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}

_NO_MERGE_RANK = 1 << 62


class Vocabulary:
    """The tokens and merges of a tokenizer file, and an Aho-Corasick automaton over the tokens.

    After a prefix is fed through ``step``, ``longest[state]`` is the longest token that is a suffix of it,
    and ``shorter`` links to each shorter match in turn. ``compatible`` determines which one BPE would produce.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config, path)
        ids = config["model"]["vocab"]
        self.added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        decoded = {token: content for content, token in self.added.items()}
        decoded |= {
            token: bytes(map(_CHAR_TO_BYTE.get, name))
            for name, token in ids.items()
            if token not in decoded
        }
        self.tokens = [decoded.get(token, b"") for token in range(max(decoded) + 1)]

        self._ranks: dict[int, int] = {}
        # Maps each token that BPE can produce to (merge rank, left token, right token).
        self._origins = {ids[name]: (-1, -1, -1) for name in _CHAR_TO_BYTE}
        known_tokens = set(_CHAR_TO_BYTE)
        for rank, merge in enumerate(config["model"]["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            if first not in known_tokens or second not in known_tokens:
                raise ValueError(
                    f"merge {rank} of {path} uses a token that no earlier merge makes"
                )
            known_tokens.add(first + second)
            left, right = ids[first], ids[second]
            if (
                left in self._origins
                and right in self._origins
                and self.compatible(left, right)
            ):
                self._origins[ids[first + second]] = (rank, left, right)
            self._ranks.setdefault(left << 32 | right, rank)
        self._build_automaton()

    def _build_automaton(self) -> None:
        token_ids = {self.tokens[token]: token for token in self._origins}
        prefixes = sorted(
            {text[:end] for text in token_ids for end in range(len(text) + 1)},
            key=lambda p: (len(p), p),
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._next = {
            states[prefix[:-1]] << 8 | prefix[-1]: states[prefix]
            for prefix in prefixes[1:]
        }
        self._fallback = [0] * len(prefixes)
        self.longest = [-1] * len(prefixes)
        self.shorter = [-1] * len(self.tokens)
        for state, prefix in enumerate(prefixes[1:], 1):
            if len(prefix) > 1:
                self._fallback[state] = self.step(
                    self._fallback[states[prefix[:-1]]], prefix[-1]
                )
            self.longest[state] = self.longest[self._fallback[state]]
            if prefix in token_ids:
                self.shorter[token_ids[prefix]] = self.longest[state]
                self.longest[state] = token_ids[prefix]

    def step(self, state: int, byte: int) -> int:
        """Return the automaton's next state after consuming ``byte``. The initial state is 0."""
        while (next_state := self._next.get(state << 8 | byte)) is None:
            state = self._fallback[state]
        return next_state

    def compatible(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as exactly that pair.

        Undoes their merges at the token boundary, latest first, looking for a cross-boundary merge that
        would have been applied earlier. Merges of equal rank are applied from left to right.
        """
        rank_limit = _NO_MERGE_RANK
        while self._ranks.get(left << 32 | right, _NO_MERGE_RANK) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


def _require_plain_byte_level(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
