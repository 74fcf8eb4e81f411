"""Main-text extraction with a recurrent block labeller.

A page becomes the sequence of its text blocks. Each block is described by the
tags, classes and ids above it and by its hashed words; a bidirectional LSTM
reads the sequence both ways, so a block is judged in the context of the whole
page. The network is small, written in numpy, and trained on generated pages of
many layouts.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.tables import read_table
from termweave.llm.training_pages import generated_page

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*+)|<[!?/][^>]*+(?:>|\Z)|[^<]++|<", re.S | re.I)
# One step through a tag: up to its end, or past an equals sign and the quoted value behind it.
ATTRIBUTE = re.compile(r"""[^>=]*+(?:(>)|=\s*+(?:"[^"]*+"|'[^']*+')?)""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr img".split())
# An element that one of these opens ends an open element of the same kind.
ENDS_ITSELF = frozenset("p li dt dd tr td th option thead tbody tfoot".split())

PATH_BUCKETS, WORD_BUCKETS, HIDDEN = 512, 32, 16
EXTRACTED = "page_id long, url string, text string, n_chars long, n_blocks long"


@dataclass
class TextBlock:
    path: tuple[str, ...]  # an entry such as "div ad" for each element around it, outermost first
    text: str
    linked: float  # share of its characters inside links


def pieces_of_markup(page: str) -> Iterator[tuple[str, str, str, str]]:
    """(text, "", "", "") for each run of text and ("", slash, name, attributes) for each tag, in order.

    Quotes count only around a value, that is, after an equals sign. What looks like a tag and
    has no end is text. Every place of the page is read a few times at most.
    """
    at, endless, last = 0, set(), len(page)  # places inside tags from where no end was found, as from any after the last
    while at < len(page):
        match = MARKUP.match(page, at)
        at = match.end()
        if match[3]:
            end, passed = at, []
            while end < last and end not in endless:
                passed.append(end)
                step = ATTRIBUTE.match(page, end)
                if not step:  # neither an end nor a value follows
                    last = end
                    continue
                end = step.end()
                if step[1]:
                    break
            else:
                endless.update(passed)
                yield match[0], "", "", ""
                continue
            yield "", match[2], match[3].lower(), page[at:end - 1]
            at = end
        elif match[0][0] != "<" or match[0] == "<":
            yield match[0], "", "", ""


def text_blocks(page: str) -> list[TextBlock]:
    """The non-empty text blocks of a page in order.

    Inline elements don't end a block, all others do. References are decoded and
    white space is folded. Unclosed and stray tags are tolerated.
    """
    open_tags: list[str] = []
    path: list[str] = []
    found: list[TextBlock] = []
    parts: list[str] = []
    links = linked = 0

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                found.append(TextBlock(tuple(path_of_block), text, min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    path_of_block: list[str] = []
    for piece, slash, tag, attributes in pieces_of_markup(page):
        if piece:
            if not parts:
                path_of_block = [p for t, p in zip(open_tags, path) if t not in INLINE]
            parts.append(piece)
            linked += len(piece) if links else 0
            continue
        if tag not in INLINE:
            close()
        if slash:
            if tag in open_tags:
                while True:
                    last = open_tags.pop()
                    path.pop()
                    links -= last == "a"
                    if last == tag:
                        break
        elif tag not in VOID:
            ended = tag if tag in ENDS_ITSELF else "p" if tag not in INLINE and "p" in open_tags else None
            if ended and ended in open_tags:
                at = len(open_tags) - 1 - open_tags[::-1].index(ended)
                if not {"ul", "ol", "table", "dl"} & set(open_tags[at:]):
                    links -= open_tags[at:].count("a")
                    del open_tags[at:], path[at:]
            names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if attributes else ""
            open_tags.append(tag)
            path.append(f"{tag} {names}".strip())
            links += tag == "a"
    close()
    return found


def bucket(word: str, buckets: int) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % buckets


@lru_cache(100_000)
def path_features(path: tuple[str, ...]) -> np.ndarray:
    """Hashed tags and name parts around a block; the two innermost elements count once more by themselves."""
    row = np.zeros(PATH_BUCKETS, np.float32)
    for depth, element in enumerate(reversed(path)):
        tag, *names = re.findall(r"[a-z]+|\d+", re.sub("([a-z])([A-Z])", r"\1 \2", element).lower())
        for word in (f"<{tag}>", *names):
            row[bucket(word, PATH_BUCKETS)] = 1
            if depth < 2:
                row[bucket(f"{word} at {depth}", PATH_BUCKETS)] = 1
    return row


def features(block: TextBlock) -> np.ndarray:
    words = block.text.lower().split()
    counts = np.bincount([bucket(w, WORD_BUCKETS) for w in words], minlength=WORD_BUCKETS) / len(words)
    return np.concatenate((path_features(block.path), counts, (np.log1p(len(words)) / 5, block.linked))).astype(np.float32)


INPUTS = PATH_BUCKETS + WORD_BUCKETS + 2


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Direction:
    """One LSTM over (step, page, input) arrays. Gates are ordered: input, forget, output, candidate."""

    weights: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray
    steps: list = field(default_factory=list)

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> Direction:
        bias = np.zeros(4 * HIDDEN)
        bias[HIDDEN:2 * HIDDEN] = 1  # remember at first
        return cls(rng.normal(0, 0.1, (INPUTS, 4 * HIDDEN)), rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)), bias)

    def run(self, rows: np.ndarray, learn: bool = False) -> np.ndarray:
        self.steps = []
        state = memory = np.zeros((rows.shape[1], HIDDEN))
        out = np.empty((*rows.shape[:2], HIDDEN))
        drive = rows @ self.weights + self.bias
        for t in range(len(rows)):
            gates = drive[t] + state @ self.recurrent
            opened, wish = sigmoid(gates[:, :3 * HIDDEN]), np.tanh(gates[:, 3 * HIDDEN:])
            i, f, o = np.split(opened, 3, axis=1)
            before, memory = memory, f * memory + i * wish
            if learn:
                self.steps.append((state, before, i, f, o, wish, np.tanh(memory)))
            state = out[t] = o * np.tanh(memory)
        return out

    def gradients(self, rows: np.ndarray, errors: np.ndarray) -> list[np.ndarray]:
        """Of weights, recurrent and bias, by going back through the steps of the last run."""
        back = np.empty((*rows.shape[:2], 4 * HIDDEN))
        d_state = d_memory = np.zeros((rows.shape[1], HIDDEN))
        d_recurrent = np.zeros_like(self.recurrent)
        for t in range(len(rows) - 1, -1, -1):
            state, before, i, f, o, wish, shown = self.steps[t]
            d_out = errors[t] + d_state
            d_memory = d_memory + d_out * o * (1 - shown ** 2)
            back[t] = np.concatenate((d_memory * wish * i * (1 - i), d_memory * before * f * (1 - f),
                                      d_out * shown * o * (1 - o), d_memory * i * (1 - wish ** 2)), axis=1)
            d_recurrent += state.T @ back[t]
            d_state, d_memory = back[t] @ self.recurrent.T, d_memory * f
        flat = back.reshape(-1, 4 * HIDDEN)
        return [rows.reshape(-1, rows.shape[2]).T @ flat, d_recurrent, flat.sum(axis=0)]


@dataclass
class BlockLabeller:
    """Tells for each block of a page whether it belongs to the main text."""

    forward: Direction
    backward: Direction
    output: np.ndarray

    def scores(self, pages: list[np.ndarray], learn: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores, inputs and hidden states by (step, page). Shorter pages are padded at their end in either direction."""
        longest = max(map(len, pages))
        rows = np.zeros((2, longest, len(pages), INPUTS))
        for k, page in enumerate(pages):
            rows[0, :len(page), k], rows[1, :len(page), k] = page, page[::-1]
        ahead, back = self.forward.run(rows[0], learn), self.backward.run(rows[1], learn)
        both = np.zeros((longest, len(pages), 2 * HIDDEN + 1))
        both[:, :, -1] = 1
        for k, page in enumerate(pages):
            both[:len(page), k, :HIDDEN] = ahead[:len(page), k]
            both[:len(page), k, HIDDEN:-1] = back[:len(page), k][::-1]
        return sigmoid(both @ self.output), rows, both

    @classmethod
    def train(cls, pages: int = 1500, rounds: int = 8, seed: int = 5) -> BlockLabeller:
        """Fit on generated pages by Adam; the same arguments give the same network."""
        rng = np.random.default_rng(seed)
        model = cls(Direction.fresh(rng), Direction.fresh(rng), rng.normal(0, 0.1, 2 * HIDDEN + 1))
        examples = []
        for _ in range(pages):
            page, main = generated_page(rng)
            blocks = text_blocks(page)
            examples.append((np.array([features(b) for b in blocks]), np.array([b.text in main for b in blocks], float)))
        examples.sort(key=lambda e: len(e[1]))
        batches = [examples[k:k + 50] for k in range(0, pages, 50)]
        weights = [x for d in (model.forward, model.backward) for x in (d.weights, d.recurrent, d.bias)] + [model.output]
        means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(rounds):
            for number in rng.permutation(len(batches)):
                rows, labels = zip(*batches[number])
                found, inputs, both = model.scores(list(rows), learn=True)
                errors = np.zeros_like(found)
                for k, wanted in enumerate(labels):
                    errors[:len(wanted), k] = (found[:len(wanted), k] - wanted) / sum(map(len, labels))
                d_both = errors[:, :, None] * model.output
                ahead, back = d_both[:, :, :HIDDEN], np.zeros_like(d_both[:, :, :HIDDEN])
                for k, wanted in enumerate(labels):
                    back[:len(wanted), k] = d_both[:len(wanted), k, HIDDEN:-1][::-1]
                slopes = [*model.forward.gradients(inputs[0], ahead), *model.backward.gradients(inputs[1], back),
                          np.einsum("tp,tph->h", errors, both)]
                step += 1
                for w, slope, mean, square in zip(weights, slopes, means, squares):
                    mean += 0.1 * (slope - mean)
                    square += 0.01 * (slope ** 2 - square)
                    w -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        for direction in (model.forward, model.backward):
            direction.steps = []
        return model

    def main_texts(self, pages: list[list[TextBlock]]) -> Iterator[str]:
        """The blocks taken as main text, joined by blanks, for each page in order."""
        chosen: dict[int, str] = {}
        order = sorted((k for k, p in enumerate(pages) if p), key=lambda k: len(pages[k]))
        while order:
            group = [order.pop()]  # the longest one left sets the number of steps
            while order and len(pages[group[0]]) * (len(group) + 1) <= 4000:
                group.append(order.pop())
            scores, _, _ = self.scores([np.array([features(b) for b in pages[k]]) for k in group])
            for column, k in enumerate(group):
                chosen[k] = " ".join(b.text for b, score in zip(pages[k], scores[:, column]) if score > 0.5)
        return (chosen.get(k, "") for k in range(len(pages)))


@lru_cache(1)
def default_labeller() -> BlockLabeller:
    return BlockLabeller.train()


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Extract the main text of ``pages`` (page_id, url, html).

    Returns one row for each input row: page_id, url, text, n_chars (code points)
    and n_blocks (all text blocks of the page). A null or blank page, or one
    without main text, has an empty text.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                blocks = [text_blocks(p or "") for p in part["html"].to_pylist()]
                texts = list(labeller.main_texts(blocks))
                yield pa.RecordBatch.from_arrays(
                    [part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64()),
                     pa.array(map(len, blocks), pa.int64())], ["page_id", "url", "text", "n_chars", "n_blocks"])

    columns = [F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")]
    return pages.select(*columns).mapInArrow(extract, EXTRACTED)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of all pages."""
    return extract_main_text(read_table(spark, data_dir, "pages"), default_labeller())
