"""The main text of web pages, found by a conditional random field.

A page is a chain of leaf blocks, each article text or not.  A linear-chain
conditional random field scores every block by the elements around it and by
its text, and every step by whether the label changes; Viterbi decoding picks
the best labels of the whole page.  The field is trained on labelled pages.
"""

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.llm.labelled_pages import labelled_pages
from ledgerlake.llm.page_blocks import Block, page_blocks

TRAINING_PAGES = 1000


def block_features(block: Block) -> list[str]:
    text = block.text
    words = text.count(" ") + 1
    return [
        "any", *block.within, f"in {block.tag}", f"words {min(7, words.bit_length())}", f"links {round(block.linked * 3)}",
        f"ends {text[-1] in '.!?:;…'}", f"sign {'©' in text or '|' in text}",
    ]


class Field:
    """Weights of a two-label chain: of a feature for label 1 against 0, and of each step between labels."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray):
        self.weights, self.steps = weights, steps

    def labels(self, blocks: list[Block]) -> list[int]:
        """The likeliest labels (Viterbi); of equal ones, leaving a block out."""
        (s00, s01), (s10, s11) = self.steps.tolist()
        off = on = 0.0
        back = []
        for i, block in enumerate(blocks):
            score = sum(self.weights.get(f, 0.0) for f in block_features(block))
            if i:
                from_off, from_on = (off + s01, on + s11), (off + s00, on + s10)
                back.append((from_on[1] > from_on[0], from_off[1] > from_off[0]))
                off, on = max(from_on), max(from_off) + score
            else:
                on = score
        label = int(on > off)
        out = [label] if blocks else []
        for steps in reversed(back):
            label = int(steps[label])
            out.append(label)
        return out[::-1]


def train(pages: list[tuple[str, list[int]]], rounds: int = 300, penalty: float = 0.001) -> Field:
    """Maximise the likelihood of the labels by gradient ascent, all pages side by side."""
    chains = [(page_blocks(html), labels) for html, labels in pages]
    assert all(len(blocks) == len(labels) for blocks, labels in chains)
    names: dict[str, int] = {}
    longest = max(len(b) for b, _ in chains)
    cell, feature = [], []
    truth, used = np.zeros((longest, len(chains))), np.zeros((longest, len(chains)), dtype=bool)
    for c, (blocks, labels) in enumerate(chains):
        for t, block in enumerate(blocks):
            truth[t, c], used[t, c] = labels[t], True
            for f in block_features(block):
                cell.append(t * len(chains) + c)
                feature.append(names.setdefault(f, len(names)))
    cell, feature = np.array(cell), np.array(feature)
    w, steps = np.zeros(len(names)), np.zeros((2, 2))
    speed_w, speed_s = np.full(len(names), 1e-8), np.full((2, 2), 1e-8)
    y = truth.astype(int)
    pairs = used[1:]
    seen_steps = np.array([[np.sum(pairs & (y[:-1] == a) & (y[1:] == b)) for b in (0, 1)] for a in (0, 1)])
    for _ in range(rounds):
        score = np.zeros((longest, len(chains), 2))
        score[..., 1] = np.bincount(cell, w[feature], longest * len(chains)).reshape(longest, -1)
        forward, backward = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            forward[t] += np.logaddexp(forward[t - 1, :, :1] + steps[0], forward[t - 1, :, 1:] + steps[1])
        for t in range(longest - 2, -1, -1):
            after = score[t + 1] + backward[t + 1]
            step = np.logaddexp(after[:, :1] + steps[:, 0], after[:, 1:] + steps[:, 1])
            backward[t] = np.where(used[t + 1][:, None], step, 0)
        both = forward + backward
        total = np.logaddexp(both[..., 0], both[..., 1])
        likely = np.exp(both[..., 1] - total)
        joint = forward[:-1, :, :, None] + steps + (score[1:] + backward[1:])[:, :, None, :] - total[:-1, :, None, None]
        gradient_w = np.bincount(feature, np.where(used, truth - likely, 0).ravel()[cell], len(names)) - penalty * len(chains) * w / 10
        gradient_s = seen_steps - (np.exp(np.minimum(joint, 0)) * pairs[..., None, None]).sum((0, 1)) - penalty * len(chains) * steps / 10
        speed_w += gradient_w**2
        speed_s += gradient_s**2
        w += 0.5 * gradient_w / np.sqrt(speed_w)
        steps += 0.5 * gradient_s / np.sqrt(speed_s)
    return Field({name: float(w[i]) for name, i in names.items()}, steps)


@functools.cache
def trained_field(pages: int = TRAINING_PAGES) -> Field:
    return train(labelled_pages(pages))


def extract(html: str | None, field: Field) -> str:
    """The article's blocks joined by blanks; empty for a page without any."""
    blocks = page_blocks(html)
    return " ".join(b.text for b, label in zip(blocks, field.labels(blocks)) if label)


def main_text(field: Field) -> Callable[[Column], Column]:
    """A column function from html to the page's main text (null and empty pages: the empty text)."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([extract(page, field) for page in pages], dtype="object")

    return text
