"""Choosing settings and features for boosted trees by racing them on rows that the fits leave aside.

All contenders grow side by side. After every few trees the worse half of each fit's contenders is dropped, and the last
one grows on until its error stops falling. Settings are drawn in a fixed order, so a larger budget tries the same ones
and more, and the same budget gives the same result.
"""

from __future__ import annotations

import time
from collections import defaultdict
from collections.abc import Hashable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from meltline.config import SEED, TARGETS
from meltline.models.boosting import Matrix, Member, Settings, ranked_features

FIRST_ROUNDS = 5
MOST_ROUNDS = 40
PATIENCE = 5
BATCH = 6  # settings that race each other


def drawn_settings(count: int, n_features: int, seed: int = SEED) -> list[Settings]:
    """The first ``count`` different settings of a random but fixed order; the first are the defaults."""
    rng, drawn = np.random.default_rng(seed), {Settings(top=n_features): None}
    space = [(2, 3), (0.05, 0.1, 0.2, 0.3), (1, 2, 5, 10, 20), sorted({max(1, n_features // k) for k in (1, 2, 4, 8)})]
    while len(drawn) < min(count, np.prod([len(s) for s in space])):
        drawn[Settings(*[s[rng.integers(len(s))] for s in space])] = None
    return list(drawn)[:count]


@dataclass
class Contender:
    """Settings tried for one fit, by one model or by one for each fold."""

    fit: Hashable
    settings: Settings
    members: list[Member]

    def result(self) -> tuple[float, int]:
        """The lowest mean error, and the number of trees (one or more) that gave it first."""
        curve = np.mean([m.squared for m in self.members], axis=0)
        rounds = 1 + int(np.argmin(curve[1:]))
        return float(curve[rounds]), rounds


def race(matrix: Matrix, contenders: list[Contender], most: int = MOST_ROUNDS) -> dict[Hashable, Contender]:
    """Each fit's winner. Contenders that are dropped keep the errors they had."""
    running = contenders
    while running:
        members = matrix.keep([m for c in running for m in c.members])
        matrix.grow(members, FIRST_ROUNDS)
        matrix.measure(members)
        by_fit = defaultdict(list)
        for c in running:
            by_fit[c.fit].append(c)
        running = []
        for same in by_fit.values():
            same.sort(key=lambda c: c.result()[0])  # stable: of equal ones the first drawn stays
            grown = len(same[0].members[0].trees)
            if len(same) > 1:
                running += same[:len(same) // 2]
            elif grown < most and grown - same[0].result()[1] < PATIENCE:
                running += same
    winners: dict[Hashable, Contender] = {}
    for c in contenders:
        if c.fit not in winners or c.result()[0] < winners[c.fit].result()[0]:
            winners[c.fit] = c
    return winners


class Fit(NamedTuple):
    """One fit to search for: its target, its encoding, the fold it must not see, and the one it compares settings on."""

    target: int
    encoding: int
    unseen: int | None
    aside: int

    def left_out(self) -> frozenset[int]:
        return frozenset() if self.unseen is None else frozenset([self.unseen])


class Choice(NamedTuple):
    """What a search found for a fit."""

    settings: Settings
    rounds: int
    ranked: list[int]


def search_fits(matrix: Matrix, fits: list[Fit], tries: int, budget_s: float) -> dict[Fit, Choice]:
    """Settings, features and number of trees for each fit, from its own training rows alone.

    A first model of each fit ranks the features; settings then also vary how many of the best it may use. ``tries``
    settings race in batches. No new batch starts after ``budget_s`` seconds, but one always runs.
    """
    began = time.monotonic()
    first = matrix.keep([matrix.member(f.target, f.encoding, f.left_out() | {f.aside}, None, Settings(top=len(matrix.features)))
                         for f in fits])
    matrix.grow(first, FIRST_ROUNDS)
    ranked = {f: ranked_features(m, matrix) for f, m in zip(fits, first, strict=True)}
    best: dict[Fit, Contender] = {}
    settings = drawn_settings(tries, len(matrix.features))
    for start in range(0, len(settings), BATCH):
        if start and time.monotonic() - began > budget_s:
            break
        found = race(matrix, [Contender(f, s, [matrix.member(f.target, f.encoding, f.left_out() | {f.aside}, f.aside, s, ranked[f])])
                              for s in settings[start:start + BATCH] for f in fits])
        best |= {f: c for f, c in found.items() if f not in best or c.result()[0] < best[f].result()[0]}
    return {f: Choice(c.settings, c.result()[1], ranked[f][:c.settings.top]) for f, c in best.items()}


def train_chosen(matrix: Matrix, choices: dict[Fit, Choice]) -> dict[Fit, Member]:
    """Train every fit on all its rows with its choice, and measure it on the fold it has not seen."""
    members = {f: matrix.member(f.target, f.encoding, f.left_out(), f.unseen, c.settings, c.ranked) for f, c in choices.items()}
    matrix.keep(list(members.values()))
    for done in range(max((c.rounds for c in choices.values()), default=0)):
        matrix.grow([members[f] for f, c in choices.items() if c.rounds > done], 1)
    matrix.measure(list(members.values()))
    return members


class Trial(NamedTuple):
    """Cross-validated mean squared error of one candidate."""

    target: str
    candidate: str
    cv_mse: float


def cross_validated_trials(matrix: Matrix, k: int, tries: int, budget_s: float) -> list[Trial]:
    """Race settings by their mean error over ``k`` folds; encoding f is the one learned without fold f.

    No new batch of settings starts after ``budget_s`` seconds, but one always runs.
    """
    began, out = time.monotonic(), []
    settings = list(dict.fromkeys(s._replace(top=len(matrix.features)) for s in drawn_settings(tries, len(matrix.features))))
    for start in range(0, len(settings), BATCH):
        if start and time.monotonic() - began > budget_s:
            break
        contenders = [Contender(t, s, [matrix.member(t, f, frozenset([f]), f, s) for f in range(k)])
                      for s in settings[start:start + BATCH] for t in range(len(TARGETS))]
        race(matrix, contenders)
        out += [Trial(TARGETS[c.fit], c.settings.label(c.result()[1]), c.result()[0]) for c in contenders]
    return out


def grow_until_no_better(matrix: Matrix, members: list[Member], patience: int, most: int = 1000) -> dict[int, int]:
    """Grow each model until ``patience`` rounds bring no lower absolute error; its best number of trees by target.

    Further trees are added to those there are, so any number of rounds costs that many trees.
    """
    running, best = matrix.keep(members), {}
    while running:
        matrix.grow(running, 1)
        last = [m for m in running if len(m.trees) == most]
        if last:
            matrix.measure(last)
        for m in running:
            errors = m.absolute[1:]  # without those of the latest tree, which are known after the next one
            best[m.target] = 1 + int(np.argmin(errors)) if errors else 1
            if len(errors) - best[m.target] >= patience and len(errors) < len(m.trees):
                m.trees.pop()
        running = [m for m in running if len(m.absolute) == len(m.trees) and len(m.trees) < most]
    return best
