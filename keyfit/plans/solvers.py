"""Path solvers that run inside executor tasks on small, fixed-size moments.

Every solver here works on standardized moments: ``R`` is the correlation-like
matrix of the usable predictors (population scaling) and ``c`` their covariance
with the response divided by their standard deviation.  Inputs are bounded by the
number of predictors, never by the number of rows, so a task's memory does not
grow with the data.

Objectives (``beta`` on the standardized scale, ``b = beta / sd``):

* lasso:  1/2 beta'R beta - c'beta + lam * |beta|_1
* ridge:  1/2 beta'R beta - c'beta + lam / (2 sd_y) * |beta|^2
* multi-response lasso:  sum over responses, penalty lam * sum_j |B_j|_2

The lasso follows its exact piecewise-linear solution path (homotopy) from the
largest useful penalty down, with the inverse of the active block updated one
predictor at a time; at each requested penalty the solution is recomputed from
the active set and verified against the KKT conditions over all predictors, with
coordinate descent as the repair when a check fails.
"""

from __future__ import annotations

import numpy as np

# --- moments -------------------------------------------------------------------------


class Moments:
    """Sufficient statistics of (x, y) rows: count, means and centered cross-products.

    ``xx`` is the population covariance of the predictors, ``xy`` their covariance
    with each response column and ``yy`` the responses' covariance.  ``size`` is each
    predictor's mean square in the sums behind ``xx``, which bounds their rounding errors.
    """

    def __init__(self, n, mean_x, mean_y, xx, xy, yy, size):
        self.n = float(n)
        self.mean_x = np.asarray(mean_x, dtype=float)
        self.mean_y = np.asarray(mean_y, dtype=float)
        self.xx = np.asarray(xx, dtype=float)
        self.xy = np.asarray(xy, dtype=float)
        self.yy = np.asarray(yy, dtype=float)
        self.size = np.asarray(size, dtype=float)

    @classmethod
    def from_sums(cls, n, sz, szz, p, shift, size=None):
        """From shifted raw sums of z = [x, y] - shift: sum z and sum z z'.

        ``size`` is given when the sums are differences of larger ones.
        """
        if n <= 0:
            d = szz.shape[0]
            return cls(0, np.zeros(p), np.zeros(d - p), np.zeros((p, p)), np.zeros((p, d - p)), np.zeros((d - p, d - p)), np.zeros(p))
        m = sz / n
        cov = szz / n - np.outer(m, m)
        mean = m + shift
        size = np.diag(szz)[:p] / n if size is None else size
        return cls(n, mean[:p], mean[p:], cov[:p, :p], cov[:p, p:], cov[p:, p:], size)


def standardize(mom: Moments, k: int = 0, rel_tol: float = 1e-12):
    """Standardized problem for response column ``k``.

    Returns (R, c, sd_x, usable, var_y).  A predictor whose variance is zero, up to the
    rounding of the sums behind it, is constant over the rows: it is unusable and gets
    coefficient 0.  The unit that a predictor is measured in makes no difference.
    """
    var = np.clip(np.diag(mom.xx).copy(), 0.0, None)
    usable = var > rel_tol * mom.size
    sd = np.where(usable, np.sqrt(np.where(usable, var, 1.0)), 1.0)
    R = mom.xx / np.outer(sd, sd)
    R[~usable, :] = 0.0
    R[:, ~usable] = 0.0
    np.fill_diagonal(R, np.where(usable, 1.0, 0.0))
    c = np.where(usable, mom.xy[:, k] / sd, 0.0)
    var_y = float(mom.yy[k, k]) if mom.yy.ndim == 2 else float(mom.yy)
    return R, c, sd, usable, var_y


def lasso_lambda_max(c: np.ndarray, usable: np.ndarray, alpha: float = 1.0) -> float:
    vals = np.abs(c[usable])
    top = float(vals.max()) if vals.size else 0.0
    return top / max(alpha, 1e-3)


def log_grid(lam_max: float, ratio: float, steps: int = 100) -> np.ndarray:
    """``steps`` values falling evenly on a log scale from lam_max to ratio * lam_max."""
    if lam_max <= 0:
        return np.zeros(steps)
    return lam_max * ratio ** (np.arange(steps) / (steps - 1))


def fixed_grid(steps: int = 100, hi: float = 3.0, lo: float = -3.0) -> np.ndarray:
    """10^(hi - (hi - lo)(s - 1)/(steps - 1)), s = 1..steps."""
    return 10.0 ** (hi - (hi - lo) * np.arange(steps) / (steps - 1))


# --- lasso ---------------------------------------------------------------------------


def kkt_violation(R, c, beta, lam, usable):
    """Largest violation of the lasso optimality conditions, relative to max(lam, tiny)."""
    G = c - R @ beta
    act = beta != 0
    v1 = np.max(np.abs(G[act] - lam * np.sign(beta[act])), initial=0.0)
    ina = usable & ~act
    v2 = np.max(np.abs(G[ina]) - lam, initial=0.0)
    return max(v1, v2, 0.0)


def _cd_polish(R, c, beta, lam, usable, tol, max_sweeps=20000):
    """Coordinate descent from ``beta`` until the KKT violation is below ``tol``."""
    G = c - R @ beta
    idx = np.where(usable)[0]
    for sweep in range(max_sweeps):
        for j in idx:
            bj = beta[j]
            z = G[j] + bj
            nb = z - lam if z > lam else (z + lam if z < -lam else 0.0)
            d = nb - bj
            if d != 0.0:
                beta[j] = nb
                G -= R[j] * d
        if sweep % 5 == 4:
            G = c - R @ beta
            if kkt_violation(R, c, beta, lam, usable) <= tol:
                return True
    return kkt_violation(R, c, beta, lam, usable) <= tol


class _ActiveSet:
    """Active predictors with their signs, the inverse of R on them, and R's columns.

    The columns ``R[:, active]`` are kept in one contiguous block that grows and
    shrinks with the set, so a step of the path is one matrix-vector product.
    """

    def __init__(self, R):
        self.R = R
        self.idx: list[int] = []
        self.sign: list[float] = []
        self.inv = np.zeros((0, 0))
        self.cols = np.empty((R.shape[0], 16))
        self.updates = 0

    @property
    def block(self):
        return self.cols[:, : len(self.idx)]

    def refresh(self):
        if self.idx:
            self.inv = np.linalg.inv(self.R[np.ix_(self.idx, self.idx)])
        else:
            self.inv = np.zeros((0, 0))
        self.updates = 0

    def try_add(self, j, s, dep_tol=1e-10):
        R = self.R
        k = len(self.idx)
        if k:
            b = self.cols[j, :k]
            mb = self.inv @ b
            schur = R[j, j] - b @ mb
        else:
            mb = np.zeros(0)
            schur = R[j, j]
        if schur <= dep_tol * R[j, j]:
            return False
        inv = np.empty((k + 1, k + 1))
        inv[:k, :k] = self.inv + np.outer(mb, mb) / schur
        inv[:k, k] = -mb / schur
        inv[k, :k] = -mb / schur
        inv[k, k] = 1.0 / schur
        self.inv = inv
        if k == self.cols.shape[1]:
            grown = np.empty((R.shape[0], 2 * k))
            grown[:, :k] = self.cols
            self.cols = grown
        self.cols[:, k] = R[:, j]
        self.idx.append(j)
        self.sign.append(s)
        self._bump()
        return True

    def drop(self, pos):
        last = len(self.idx) - 1
        if pos != last:
            self.idx[pos], self.idx[last] = self.idx[last], self.idx[pos]
            self.sign[pos], self.sign[last] = self.sign[last], self.sign[pos]
            perm = np.arange(last + 1)
            perm[pos], perm[last] = last, pos
            self.inv = self.inv[np.ix_(perm, perm)]
            self.cols[:, [pos, last]] = self.cols[:, [last, pos]]
        inv = self.inv
        col = inv[:last, last]
        self.inv = inv[:last, :last] - np.outer(col, col) / inv[last, last]
        self.idx.pop()
        self.sign.pop()
        self._bump()

    def _bump(self):
        self.updates += 1
        if self.updates >= 40:
            self.refresh()


def _kkt_from_gradient(G, beta, lam, usable):
    act = beta != 0
    v1 = np.max(np.abs(G[act] - lam * np.sign(beta[act])), initial=0.0)
    v2 = np.max(np.abs(G[usable & ~act]) - lam, initial=0.0)
    return max(v1, v2, 0.0)


def lasso_path(R, c, usable, lambdas, tol: float = 1e-9, start=None):
    """Exact lasso solutions (standardized scale) at each penalty.

    Follows the piecewise-linear solution path (homotopy) from the largest useful
    penalty down, stepping from breakpoint to breakpoint: a predictor enters when
    its gradient reaches the penalty and leaves when its coefficient reaches zero.
    A predictor that is a linear combination of the active ones is held out, which
    keeps the optimality conditions (its gradient is tied to the active ones).  At
    each requested penalty the solution is recomputed from the active set and
    checked against the KKT conditions; a failed check is repaired by coordinate
    descent.  ``start = (lam0, beta0)`` resumes the path from a known solution at
    ``lam0`` (all requested penalties must be below it).  Returns (betas of shape
    (len(lambdas), p), converged flags).
    """
    lambdas = np.asarray(lambdas, dtype=float)
    L, p = len(lambdas), c.shape[0]
    out = np.zeros((L, p))
    conv = np.ones(L, dtype=bool)
    order = np.argsort(-lambdas, kind="stable")
    grid = lambdas[order]
    idx = np.where(usable)[0]
    if idx.size == 0:
        return out, conv
    act = _ActiveSet(R)
    in_act = np.zeros(p, dtype=bool)
    gi = 0
    if start is None:
        cu = np.abs(c[idx])
        lam = float(cu.max())
        while gi < L and grid[gi] >= lam:
            gi += 1  # zero solution
        if gi == L or lam <= 0:
            return out, conv
        beta = np.zeros(p)
        g = c.copy()
        j0 = int(idx[np.argmax(cu)])
        act.try_add(j0, float(np.sign(c[j0])))
        in_act[j0] = True
    else:
        lam, beta = float(start[0]), np.array(start[1], dtype=float)
        for j in np.nonzero(beta)[0]:
            if act.try_add(int(j), float(np.sign(beta[j]))):
                in_act[j] = True
        g = c - R @ beta
        if not act.idx:
            # resume from zero: the first predictor enters where its gradient meets the penalty
            cu = np.abs(g[idx])
            lam = min(lam, float(cu.max()))
            while gi < L and grid[gi] >= lam:
                gi += 1
            if gi == L or lam <= 0:
                return out, conv
            j0 = int(idx[np.argmax(cu)])
            act.try_add(j0, float(np.sign(g[j0])))
            in_act[j0] = True
    blocked = np.zeros(p, dtype=bool)
    last_dropped = -1
    scale = max(lam, 1e-300)
    guard = 0
    stale = True  # the direction changes only when the active set does
    while gi < L:
        guard += 1
        if guard > 50 * (p + 10) + 10 * L:
            break
        if stale:
            A = list(act.idx)
            sA = np.array(act.sign)
            u = act.inv @ sA if A else np.zeros(0)
            a = act.block @ u if A else np.zeros(p)
            stale = False
        d_grid = lam - grid[gi]
        # entering predictors
        cand = usable & ~in_act & ~blocked
        d_enter, j_enter = np.inf, -1
        if cand.any():
            ci = np.where(cand)[0]
            gc, ac = g[ci], a[ci]
            with np.errstate(divide="ignore", invalid="ignore"):
                den1, den2 = 1.0 - ac, 1.0 + ac
                d1 = np.where(den1 > 1e-12, np.maximum(lam - gc, 0.0) / den1, np.inf)
                d2 = np.where(den2 > 1e-12, np.maximum(lam + gc, 0.0) / den2, np.inf)
            dm = np.minimum(d1, d2)
            if last_dropped >= 0:
                # the predictor that just left may not re-enter at once
                dm = np.where((ci == last_dropped) & (dm <= 1e-12 * max(lam, 1e-300)), np.inf, dm)
            k = int(np.argmin(dm))
            d_enter, j_enter = float(dm[k]), int(ci[k])
        # predictors leaving (coefficient reaches zero)
        d_cross, pos_cross = np.inf, -1
        if A:
            bA = beta[A]
            with np.errstate(divide="ignore", invalid="ignore"):
                dc = np.where(u != 0, -bA / u, np.inf)
            dc = np.where(dc > 1e-15 * scale, dc, np.inf)
            k = int(np.argmin(dc))
            d_cross, pos_cross = float(dc[k]), k
        delta = min(d_grid, d_enter, d_cross)
        if A:
            beta[A] += delta * u
        g -= delta * a
        lam -= delta
        if delta == d_grid:
            lam = float(grid[gi])
            # exact solution on the active set at this penalty
            if A:
                bA = act.inv @ (c[A] - lam * sA)
                if np.all(np.sign(bA) == sA) or np.all(np.abs(bA[np.sign(bA) != sA]) < 1e-12):
                    beta[:] = 0.0
                    beta[A] = bA
            # beta is zero off the active set, whose columns of R are kept in one block
            g = c - act.block @ beta[act.idx] if act.idx else c.copy()
            ok = _kkt_from_gradient(g, beta, lam, usable) <= tol * max(1.0, lam)
            if not ok:
                ok = _cd_polish(R, c, beta, lam, usable, tol * max(1.0, lam))
                # restart the path state from the repaired solution
                act = _ActiveSet(R)
                in_act[:] = False
                for j in np.where(beta != 0)[0]:
                    if act.try_add(int(j), float(np.sign(beta[j]))):
                        in_act[j] = True
                g = c - R @ beta
                stale = True
            out[order[gi]] = beta
            conv[order[gi]] = ok
            gi += 1
            continue
        stale = True
        if delta == d_cross:
            j = A[pos_cross]
            beta[j] = 0.0
            act.drop(pos_cross)
            in_act[j] = False
            last_dropped = j
            blocked[:] = False
        else:
            last_dropped = -1
            if act.try_add(j_enter, float(np.sign(g[j_enter]))):
                in_act[j_enter] = True
            else:
                blocked[j_enter] = True
    while gi < L:  # guard tripped: finish by coordinate descent
        lam = float(grid[gi])
        ok = _cd_polish(R, c, beta, lam, usable, tol * max(1.0, lam))
        out[order[gi]] = beta
        conv[order[gi]] = ok
        gi += 1
    return out, conv


# --- ridge ---------------------------------------------------------------------------


def ridge_path(R, c, usable, lambdas, sd_y: float):
    """Ridge solutions at each penalty: (R + lam / sd_y I) beta = c on usable predictors."""
    p = c.shape[0]
    out = np.zeros((len(lambdas), p))
    u = np.where(usable)[0]
    if u.size == 0:
        return out
    w, V = np.linalg.eigh(R[np.ix_(u, u)])
    w = np.clip(w, 0.0, None)
    Vc = V.T @ c[u]
    scale = 1.0 / sd_y if sd_y > 0 else 0.0
    for li, lam in enumerate(lambdas):
        out[li, u] = V @ (Vc / (w + lam * scale))
    return out


# --- multi-response lasso ------------------------------------------------------------


def _group_refine(R, C, B, lam, A, iters=300, tol=1e-14, memory=6):
    """Solve the block KKT system on support A by reweighted linear solves.

    With the block norms fixed the conditions are linear,
    (R_AA + lam diag(1 / |B_j|)) B_A = C_A, so iterating on the norms converges to
    the exact solution on that support.  The iteration is a linearly convergent
    fixed point, accelerated with Anderson mixing of the last few iterates.
    """
    RA = R[np.ix_(A, A)]
    CA = C[A]
    x = B[A].ravel().copy()
    shape = CA.shape

    def step(v):
        BA = v.reshape(shape)
        nu = np.linalg.norm(BA, axis=1)
        if np.any(nu <= 0) or not np.all(np.isfinite(nu)):
            return None
        try:
            return np.linalg.solve(RA + np.diag(lam / nu), CA).ravel()
        except np.linalg.LinAlgError:
            return None

    xs, gs = [], []
    for _ in range(iters):
        gx = step(x)
        if gx is None:
            return None
        f = gx - x
        if np.max(np.abs(f)) <= tol * (1.0 + np.max(np.abs(gx))):
            return gx.reshape(shape)
        xs.append(x)
        gs.append(gx)
        if len(xs) > memory:
            xs.pop(0)
            gs.pop(0)
        if len(xs) >= 2:
            F = np.stack([g - v for g, v in zip(gs, xs)], axis=1)
            dF = np.diff(F, axis=1)
            try:
                gamma = np.linalg.lstsq(dF, f, rcond=None)[0]
            except np.linalg.LinAlgError:
                gamma = np.zeros(dF.shape[1])
            G = np.stack(gs, axis=1)
            cand = gx - np.diff(G, axis=1) @ gamma
            # keep the mixed point only when it is a valid support point
            if np.all(np.linalg.norm(cand.reshape(shape), axis=1) > 0):
                x = cand
                continue
        x = gx
    return x.reshape(shape)


def group_kkt_violation(R, C, B, lam, usable):
    G = C - R @ B
    nb = np.linalg.norm(B, axis=1)
    act = nb > 0
    v1 = 0.0
    if act.any():
        v1 = float(np.max(np.abs(G[act] - lam * B[act] / nb[act, None])))
    ina = usable & ~act
    v2 = float(np.max(np.linalg.norm(G[ina], axis=1) - lam, initial=0.0))
    return max(v1, v2, 0.0)


def _fista_group(R, C, B, lam, Lip, usable, iters):
    """Accelerated proximal gradient for the multi-response lasso, with gradient restarts."""
    Y = B.copy()
    prev = B.copy()
    t = 1.0
    step = 1.0 / Lip
    mask = usable[:, None]
    for _ in range(iters):
        Z = Y - (R @ Y - C) * step
        norms = np.sqrt(np.einsum("ij,ij->i", Z, Z))
        with np.errstate(divide="ignore", invalid="ignore"):
            shrink = np.where(norms > lam * step, 1.0 - lam * step / norms, 0.0)
        Bn = np.where(mask, Z * shrink[:, None], 0.0)
        if np.sum((Y - Bn) * (Bn - prev)) > 0:
            t = 1.0
        tn = 0.5 * (1.0 + np.sqrt(1.0 + 4.0 * t * t))
        Y = Bn + ((t - 1.0) / tn) * (Bn - prev)
        prev, t = Bn, tn
    return prev


def group_lasso_path(R, C, usable, lambdas, tol: float = 1e-9):
    """Multi-response lasso: B (p x q) at each penalty, group penalty on rows of B.

    Accelerated proximal gradient (warm-started along the path) finds the support;
    a reweighted exact solve on that support polishes the solution; the block KKT
    conditions over all predictors decide whether it is accepted.
    """
    p, q = C.shape
    B = np.zeros((p, q))
    out = np.zeros((len(lambdas), p, q))
    conv = np.zeros(len(lambdas), dtype=bool)
    u = np.where(usable)[0]
    if u.size == 0:
        return out, np.ones(len(lambdas), dtype=bool)
    Lip = float(np.linalg.eigvalsh(R[np.ix_(u, u)]).max()) * 1.0001
    for li, lam in enumerate(lambdas):
        iters = 100
        for _attempt in range(12):
            B = _fista_group(R, C, B, lam, Lip, usable, iters)
            A = np.where(np.any(B != 0, axis=1))[0]
            if A.size == 0:
                if group_kkt_violation(R, C, B, lam, usable) <= tol * max(1.0, lam):
                    conv[li] = True
                    break
            else:
                BA = _group_refine(R, C, B, lam, A)
                if BA is not None:
                    trial = np.zeros((p, q))
                    trial[A] = BA
                    if group_kkt_violation(R, C, trial, lam, usable) <= tol * max(1.0, lam):
                        B = trial
                        conv[li] = True
                        break
            iters *= 2
        out[li] = B
    return out, conv
