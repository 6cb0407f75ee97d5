"""Long-only portfolio solvers on the capped simplex ``{Σw = 1, lo <= w <= hi}`` in NumPy.

These run inside Spark tasks, one small dense problem per scenario; the data-sized work (moments)
is done in Spark before. Nothing here touches Spark.

- ``solve_qp``: minimise ``½ wᵀQw + cᵀw`` with a primal active-set method (exact on the final face;
  a tiny ridge keeps singular covariance matrices solvable).
- ``min_variance``: ``Q = 2 · periods · Σ``.
- ``max_sharpe``: the tangency portfolio lies on the efficient frontier ``w(t) = argmin periods·wᵀΣw -
  t·aᵀw`` (``a = periods·μ - rf``). The Sharpe ratio is unimodal along that curve, so a log-spaced
  scan of ``t`` followed by golden-section refinement finds it. When no portfolio beats the
  risk-free rate the best ratio lies at a corner of the simplex, and a search over corners finds it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

FEAS_TOL = 1e-9


@dataclass
class Solution:
    status: str
    weights: np.ndarray | None
    objective: float | None = None


def feasible(n: int, lo: float, hi: float) -> bool:
    return n > 0 and n * hi >= 1 - FEAS_TOL and n * lo <= 1 + FEAS_TOL and lo <= hi


def project(v: np.ndarray, lo: float, hi: float) -> np.ndarray:
    """Euclidean projection onto ``{Σw = 1, lo <= w <= hi}``: ``clip(v - τ, lo, hi)`` with the shift
    ``τ`` found exactly among the breakpoints ``v - lo`` and ``v - hi`` (sorted, then interpolated)."""
    bps = np.sort(np.concatenate([v - lo, v - hi]))

    def total(tau):
        return np.clip(v - tau, lo, hi).sum()

    sums = np.array([total(b) for b in bps]) if len(v) <= 64 else np.clip(v[None, :] - bps[:, None], lo, hi).sum(1)
    # total() is non-increasing in tau; find the bracket where it crosses 1 and interpolate linearly.
    k = int(np.searchsorted(-sums, -1.0, side="left"))
    if k == 0:
        return np.clip(v - bps[0], lo, hi)
    if k >= len(bps):
        return np.clip(v - bps[-1], lo, hi)
    t0, t1, s0, s1 = bps[k - 1], bps[k], sums[k - 1], sums[k]
    tau = t0 if s0 == s1 else t0 + (s0 - 1.0) * (t1 - t0) / (s0 - s1)
    return np.clip(v - tau, lo, hi)


def solve_qp(q: np.ndarray, c: np.ndarray, lo: float, hi: float, state=None, max_iter: int | None = None):
    """Minimise ``½ wᵀqw + cᵀw`` on the capped simplex. Returns ``(w, state)``; pass ``state`` back to
    warm-start a nearby problem."""
    n = len(c)
    scale = max(float(np.trace(q)) / n, 1e-300)
    qr = q + np.eye(n) * scale * 1e-12
    if state is None:
        w = np.full(n, 1.0 / n)
        bound = np.zeros(n, dtype=np.int8)  # 0 free, -1 at lo, +1 at hi
    else:
        w, bound = state[0].copy(), state[1].copy()
    max_iter = max_iter or (20 * n + 100)
    for _ in range(max_iter):
        free = bound == 0
        g = qr @ w + c
        k = int(free.sum())
        if k:
            fi = np.flatnonzero(free)
            kkt = np.zeros((k + 1, k + 1))
            kkt[:k, :k] = qr[np.ix_(fi, fi)]
            kkt[:k, k] = 1.0
            kkt[k, :k] = 1.0
            rhs = np.concatenate([-g[fi], [0.0]])
            sol = np.linalg.solve(kkt, rhs)
            d = np.zeros(n)
            d[fi] = sol[:k]
            nu = sol[k]
        else:
            d = np.zeros(n)
            nu = None
        if np.max(np.abs(d)) <= 1e-15 * max(1.0, np.max(np.abs(w))):
            gf = qr @ w + c
            if nu is None or k == 0:
                lo_ix, hi_ix = bound < 0, bound > 0
                lo_b = np.max(-gf[lo_ix]) if lo_ix.any() else -np.inf
                hi_b = np.min(-gf[hi_ix]) if hi_ix.any() else np.inf
                nu = 0.5 * (lo_b + hi_b) if np.isfinite(lo_b) and np.isfinite(hi_b) else (
                    lo_b if np.isfinite(lo_b) else hi_b)
            else:
                nu = -np.mean(gf[free])
            lam = gf + nu
            viol = np.where(bound < 0, -lam, np.where(bound > 0, lam, 0.0))
            j = int(np.argmax(viol))
            if viol[j] <= 1e-13 * max(1.0, np.max(np.abs(gf))):
                break
            bound[j] = 0
            continue
        alpha, block, side = 1.0, -1, 0
        fi = np.flatnonzero(free)
        dn = d[fi]
        neg, pos = dn < -1e-300, dn > 1e-300
        if neg.any():
            r = (lo - w[fi][neg]) / dn[neg]
            j = int(np.argmin(r))
            if r[j] < alpha:
                alpha, block, side = max(r[j], 0.0), fi[neg][j], -1
        if pos.any():
            r = (hi - w[fi][pos]) / dn[pos]
            j = int(np.argmin(r))
            if r[j] < alpha:
                alpha, block, side = max(r[j], 0.0), fi[pos][j], 1
        w = w + alpha * d
        if block >= 0:
            w[block] = lo if side < 0 else hi
            bound[block] = side
    w = np.clip(w, lo, hi)
    w = w + (1.0 - w.sum()) / n if abs(w.sum() - 1) > 1e-15 else w
    return w, (w.copy(), bound.copy())


def min_variance(sigma: np.ndarray, lo: float, hi: float, periods: int = 252) -> Solution:
    """Minimum of ``periods · wᵀΣw`` on the capped simplex."""
    n = len(sigma)
    if not feasible(n, lo, hi):
        return Solution("infeasible", None)
    w, _ = solve_qp(2.0 * periods * sigma, np.zeros(n), lo, hi)
    return Solution("ok", w, float(periods * w @ sigma @ w))


def sharpe(w: np.ndarray, mu: np.ndarray, sigma: np.ndarray, rf: float, periods: int = 252) -> float:
    var = float(periods * w @ sigma @ w)
    if var <= 0:
        return -math.inf
    return (float(periods * w @ mu) - rf) / math.sqrt(var)


def max_return_vertex(a: np.ndarray, lo: float, hi: float) -> np.ndarray:
    """The feasible weights with the largest ``aᵀw``: fill the best assets to the cap."""
    n = len(a)
    w = np.full(n, lo)
    room = 1.0 - lo * n
    for i in np.argsort(-a, kind="stable"):
        add = min(hi - lo, room)
        w[i] += add
        room -= add
        if room <= 0:
            break
    return w


def max_sharpe(mu: np.ndarray, sigma: np.ndarray, lo: float, hi: float, rf: float,
               periods: int = 252) -> Solution:
    """Weights maximising ``(periods·wᵀμ - rf) / sqrt(periods·wᵀΣw)`` on the capped simplex."""
    n = len(mu)
    if not feasible(n, lo, hi):
        return Solution("infeasible", None)
    a = periods * mu - rf
    q = 2.0 * periods * sigma
    scale = max(float(np.mean(np.abs(np.diag(q)))) / max(float(np.max(np.abs(a))), 1e-300), 1e-300)
    cache: dict[float, tuple[np.ndarray, float]] = {}
    state = [None]

    def at(t: float):
        if t not in cache:
            w, state[0] = solve_qp(q, -t * a, lo, hi, state[0])
            cache[t] = (w, sharpe(w, mu, sigma, rf, periods))
        return cache[t]

    grid = [0.0] + [scale * 10.0 ** e for e in np.linspace(-6, 8, 29)]
    vals = [at(t)[1] for t in grid]
    best = int(np.argmax(vals))
    lo_t = grid[max(best - 1, 0)]
    hi_t = grid[min(best + 1, len(grid) - 1)]
    # Golden-section refinement in log t (linear when the bracket starts at 0).
    use_log = lo_t > 0
    x0, x1 = (math.log(lo_t), math.log(hi_t)) if use_log else (lo_t, hi_t)
    to_t = (lambda x: math.exp(x)) if use_log else (lambda x: x)
    phi = (math.sqrt(5) - 1) / 2
    c, d = x1 - phi * (x1 - x0), x0 + phi * (x1 - x0)
    fc, fd = at(to_t(c))[1], at(to_t(d))[1]
    for _ in range(80):
        if fc >= fd:
            x1, d, fd = d, c, fc
            c = x1 - phi * (x1 - x0)
            fc = at(to_t(c))[1]
        else:
            x0, c, fc = c, d, fd
            d = x0 + phi * (x1 - x0)
            fd = at(to_t(d))[1]
        if abs(x1 - x0) <= 1e-12 * max(1.0, abs(x0)):
            break
    top = max_return_vertex(a, lo, hi)
    candidates = [cache[t][0] for t in cache] + [top]
    w = max(candidates, key=lambda v: sharpe(v, mu, sigma, rf, periods))
    if float(a @ top) <= 0:
        w = max([w, *_best_corners(a, sigma, lo, hi)], key=lambda v: sharpe(v, mu, sigma, rf, periods))
    return Solution("ok", w, sharpe(w, mu, sigma, rf, periods))


# Corners from which the search starts, besides the one with the largest return.
CORNER_STARTS = 100


def _best_corners(excess: np.ndarray, sigma: np.ndarray, lo: float, hi: float) -> list[np.ndarray]:
    """Corners of the capped simplex that no neighbour beats, for when no portfolio has a return above
    the risk-free rate.

    The Sharpe ratio is then minus a shortfall over the risk. Risk over shortfall, a convex function
    over a positive linear one, is largest at a corner. Neighbours differ by the weight that one pair of
    assets exchanges. A start fills one asset first and then those that move with it most.
    """
    spread = np.diag(sigma)
    alone = excess / np.sqrt(np.maximum(spread, 1e-300))
    starts = [max_return_vertex(excess, lo, hi)]
    for first in np.argsort(-alone, kind="stable")[:CORNER_STARTS]:
        along = sigma[first].copy()
        along[first] = np.inf
        starts.append(max_return_vertex(along, lo, hi))
    pair_spread = spread[:, None] + spread[None, :] - 2 * sigma
    tops = []
    for w in starts:
        best = -math.inf
        while True:
            cov = sigma @ w
            moved = np.maximum(np.minimum.outer(w - lo, hi - w), 0.0)  # from the row's asset to the column's
            var = w @ cov + 2 * moved * (cov[None, :] - cov[:, None]) + moved ** 2 * pair_spread
            gain = excess @ w + moved * (excess[None, :] - excess[:, None])
            ratio = np.where(var > 0, gain / np.sqrt(np.maximum(var, 1e-300)), -math.inf)
            i, j = np.unravel_index(int(np.argmax(ratio)), ratio.shape)
            if not ratio[i, j] > best + 1e-12 * abs(best) if math.isfinite(best) else not math.isfinite(ratio[i, j]):
                break
            best, step = ratio[i, j], moved[i, j]
            w = w.copy()
            w[i] -= step
            w[j] += step
        tops.append(w)
    return tops


def psd_clip(sigma: np.ndarray, rel_tol: float = 1e-12) -> tuple[np.ndarray, bool]:
    """Symmetrise and set negative eigenvalues to 0. The flag is True when any eigenvalue was below
    ``-rel_tol`` times the largest magnitude (rounding noise does not count)."""
    s = 0.5 * (sigma + sigma.T)
    vals, vecs = np.linalg.eigh(s)
    limit = rel_tol * max(float(np.max(np.abs(vals))), 1e-300)
    fixed = bool(np.any(vals < -limit))
    if not np.any(vals < 0):
        return s, False
    clipped = (vecs * np.maximum(vals, 0.0)) @ vecs.T
    return 0.5 * (clipped + clipped.T), fixed
