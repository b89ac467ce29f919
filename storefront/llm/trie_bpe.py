"""BPE encoding and decoding of whole texts for vocabularies that mark word ends.

A text is cut into words exactly as the tokenizer cuts it. The distinct words
of a slice of documents form a trie. It is kept as a sorted list: going
through it in order visits the trie depth-first, and a stack holds the path
from the root to the current word.

For each prefix on that path one number is enough: the last token of the
prefix's own encoding. It is the only token that ends the prefix and that
merging would not join with, or cut differently from, the last token of what
stands before it. A prefix that many words share is therefore encoded once,
and a word's tokens are read off by stepping back from its end.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from storefront.llm.segments import PLAIN, byte_letters
from storefront.llm.texts import per_text, read_table, tokenizer_file

#: Chunks of text remembered by one task before its memory starts afresh.
MEMORY_ENTRIES = 400_000
MEMORY_LENGTH = 64
#: Text whose new words form one trie.
SLICE_BYTES = 8_000_000


class PrefixTrie:
    """Encodes sorted distinct words, sharing the work on common prefixes."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], word_end: str):
        self.vocabulary, self.word_end = vocabulary, word_end
        self.token = {number: token for token, number in vocabulary.items()}
        self.rank = {tuple(pair): i for i, pair in enumerate(merges)}
        self.letters = {number: len(token) for token, number in vocabulary.items()} | {-1: 0}
        self.size = max(self.token, default=0) + 2
        self.fits: dict[int, bool] = {}

    def merge(self, symbols: list[str]) -> list[str]:
        """Plain BPE: join the pair of the lowest rank, everywhere, until none is left."""
        none = len(self.rank)
        while len(symbols) > 1:
            ranks = [self.rank.get(pair, none) for pair in zip(symbols, symbols[1:])]
            rank = min(ranks)
            if rank == none:
                break
            joined, i = [], 0
            while i < len(symbols):
                if i < len(ranks) and ranks[i] == rank:
                    joined.append(symbols[i] + symbols[i + 1])
                    i += 2
                else:
                    joined.append(symbols[i])
                    i += 1
            symbols = joined
        return symbols

    def symbols(self, token: str) -> list[str]:
        if token.endswith(self.word_end) and len(token) > len(self.word_end):
            letters = token[: -len(self.word_end)]
            return [*letters[:-1], letters[-1] + self.word_end]
        return list(token)

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves two tokens as they are (``left`` is -1 where a word starts)."""
        tokens = [self.token[number] for number in (left, right) if number >= 0]
        known = self.merge([symbol for token in tokens for symbol in self.symbols(token)]) == tokens
        if len(self.fits) >= 2_000_000:
            self.fits.clear()
        self.fits[left * self.size + right] = known
        return known

    def last_token(self, text: str, path: list[int], end: str = "") -> int:
        """The last token of ``text`` + ``end``; ``path[k]`` is that of its first k letters.

        Only one token fits, so the order of trial is free: most often the new
        letter extends the last token so far, or starts a short one.
        """
        number_of, fits, size, last = self.vocabulary.get, self.fits.get, self.size, len(text) - 1
        begun = last - self.letters[path[last]]
        for starts in ((begun,), range(last, begun, -1), range(begun - 1, -1, -1)):
            for start in starts:
                token = number_of(text[start:] + end)
                if token is not None:
                    fit = fits(path[start] * size + token)
                    if fit or fit is None and self.stay_apart(path[start], token):
                        return token
        raise ValueError(f"the vocabulary lacks a letter of {text!r}")

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """The token ids of each distinct non-empty word."""
        found, before, path, letters, end = {}, "", [-1], self.letters, len(self.word_end)
        for word in sorted(words):
            n = len(word)
            shared, most = 0, min(len(before), n - 1)
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del path[shared + 1 :]
            for k in range(len(path), n):
                path.append(self.last_token(word[:k], path))
            token = self.last_token(word, path, self.word_end)
            tokens, at = [token], n + end - letters[token]
            while at:
                tokens.append(path[at])
                at -= letters[path[at]]
            tokens.reverse()
            found[word] = tokens
            before = word
        return found


def encode_and_decode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Token ids and decoded text of every row of ``docs``, without moving rows.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit
    integers, one after another) and ``decoded``, the tokens written one after
    another with a space between them, which is how a vocabulary without a
    decoder of its own is read back. No special tokens are added; those
    written in a text are read as the tokenizer reads them. A null text counts
    as an empty one. Every row is answered, whether its ``doc_id`` is null or
    repeated; other columns are not read.
    """

    def make():
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        described = json.loads(tokenizer_json)
        model, special = described["model"], [token["content"] for token in described["added_tokens"]]
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        trie = PrefixTrie(model["vocab"], map(tuple, merges), model["end_of_word_suffix"])
        memory: dict[str, tuple[bytes, str]] = {}
        letters, token_of = byte_letters(), trie.token

        def learn(chunks: set[str]) -> dict[str, tuple[bytes, str]]:
            words_of = {}
            for chunk in chunks:
                if plain := PLAIN.fullmatch(chunk):
                    words = [word.lower() for word in plain.group(1, 2, 4, 5) if word]
                    words_of[chunk] = [w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(letters) for w in words]
                elif not any(token in chunk for token in special):
                    pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(chunk))
                    words_of[chunk] = [word for word, _ in pre_tokens]
            encoded = trie.encode({word for words in words_of.values() for word in words})
            new = {}
            for chunk in chunks:
                if chunk in words_of:
                    words = words_of[chunk]
                    ids = encoded[words[0]] if len(words) == 1 else [i for word in words for i in encoded[word]]
                    tokens = [token_of[i] for i in ids]
                else:
                    encoding = tokenizer.encode(chunk, add_special_tokens=False)
                    tokens, ids = encoding.tokens, encoding.ids
                new[chunk] = array("I", ids).tobytes(), " ".join(tokens)
            return new

        def work(texts: list[bytes | None]) -> tuple[list, list, list]:
            chunks = [(text or b"").decode().replace("\n", " ").split(" ") for text in texts]
            new = learn(set().union(*chunks).difference(memory, [""]))
            long = {chunk: new.pop(chunk) for chunk in [c for c in new if len(c) > MEMORY_LENGTH]}
            if len(memory) + len(new) > MEMORY_ENTRIES:
                memory.clear()
                new |= learn(set().union(*chunks).difference(new, long, [""]))
                long |= {chunk: new.pop(chunk) for chunk in [c for c in new if len(c) > MEMORY_LENGTH]}
            memory.update(new)
            ids, decoded = [], []
            for parts in chunks:
                pairs = [memory.get(part) or long[part] for part in parts if part]
                ids.append(b"".join([pair[0] for pair in pairs]))
                decoded.append(" ".join([pair[1] for pair in pairs if pair[1]]))
            return [len(x) // 4 for x in ids], ids, decoded

        return work

    return per_text(docs, make, {"n_tokens": "long", "ids": "binary", "decoded": "string"}, SLICE_BYTES)


def document_encodings(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    from pyspark.sql import functions as F

    encoded = encode_and_decode(read_table(spark, source, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
