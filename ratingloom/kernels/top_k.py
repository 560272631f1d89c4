"""Top-k search over one bounded-size item block for a batch of users."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratingloom.kernels.arrays import parent_row_indices, to_matrix

USERS_PER_CHUNK = 2048
INITIAL_TILE_SIZE = 128
MAX_TILE_SIZE = 1024

_LOWEST_SCORE = np.finfo(np.float64).min


class ItemBlock:
    """A block of items (``item``, ``features``, ``bonus``), scored tile by tile in input order.

    A tile is pruned for a user when its Cauchy-Schwarz bound is below their k-th best score, so
    sorting items by descending norm and bonus saves most of the work without changing the result.
    """

    def __init__(self, items: pa.Table, decimals: int):
        self._keys = items["item"].combine_chunks()
        self._key_order = np.asarray(pc.rank(self._keys))
        self._vectors = to_matrix(items["features"])
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._bonus = np.asarray(items["bonus"])
        self._decimals = decimals
        self._slack = 2 * 10.0**-decimals
        self._bonus_order = np.argsort(
            np.lexsort((self._key_order, -self._rounded(self._bonus)))
        )

    def search(self, users: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield each user's top ``wanted`` items, breaking ties by ascending item key.

        Excludes items in ``seen``, items at or after position ``horizon`` and items that score
        below ``floor``.
        """
        for start in range(0, users.num_rows, USERS_PER_CHUNK):
            chunk = users.slice(start, USERS_PER_CHUNK)
            user, item, product, rank = self._best(chunk)
            yield pa.record_batch(
                {
                    "reviewer_id": chunk["reviewer_id"].take(user),
                    "wanted": chunk["wanted"].take(user),
                    "rank": rank.astype(np.int32),
                    "item": self._keys.take(item),
                    "model_score": product,
                    "score": product + self._bonus[item],
                }
            )

    def _best(self, users: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        vectors = to_matrix(users["features"])
        norms = np.linalg.norm(vectors, axis=1)
        k, scan_limit, min_score = (
            np.array(users[name]) for name in ("wanted", "horizon", "floor")
        )
        seen_user = parent_row_indices(users["seen"])
        seen_item = np.asarray(
            pc.index_in(pc.list_flatten(users["seen"]), self._keys).fill_null(-1)
        )
        # A zero vector ties across whole tiles, but its top-k can only hold the items ranked first by bonus and key.
        is_zero = ~vectors.any(axis=1) & (scan_limit >= len(self._keys))
        depth = np.where(
            is_zero, k + np.bincount(seen_user, minlength=len(k)), len(self._keys)
        )

        user = item = rank = np.empty(0, np.int64)
        product = np.empty(0)
        kth_key = np.full(users.num_rows, np.inf)
        for tile in _tiles(len(self._keys)):
            upper_bounds = score_upper_bounds(
                norms, self._norms[tile], self._bonus[tile]
            )
            is_active = (upper_bounds >= min_score - self._slack) & (
                scan_limit > tile.start
            )
            is_active &= depth > self._bonus_order[tile].min()
            active = np.flatnonzero(is_active)
            if not active.size:
                continue

            products = vectors[active] @ self._vectors[tile].T
            scores = products + self._bonus[tile]
            seen_mask = (
                is_active[seen_user]
                & (seen_item >= tile.start)
                & (seen_item < tile.stop)
            )
            scores[
                np.searchsorted(active, seen_user[seen_mask]),
                seen_item[seen_mask] - tile.start,
            ] = -np.inf
            if scan_limit[active].min() < tile.stop:
                scores[np.arange(tile.start, tile.stop) >= scan_limit[active, None]] = (
                    -np.inf
                )
            zero_idx = np.flatnonzero(is_zero[active])
            scores[zero_idx] = np.where(
                self._bonus_order[tile] < depth[active[zero_idx], None],
                scores[zero_idx],
                -np.inf,
            )

            rows, columns = self._contenders(scores, min_score[active], k[active].max())
            # Identical vectors produce many ties with the k-th score; only those with lower keys need to be merged.
            ties = (
                self._rounded(scores[rows, columns])
                == self._rounded(min_score[active])[rows]
            )
            is_candidate = ~ties | (
                self._key_order[tile][columns] < kth_key[active][rows]
            )
            rows = rows[is_candidate]
            columns = columns[is_candidate]
            if not rows.size:
                continue
            user = np.concatenate([user, active[rows]])
            item = np.concatenate([item, columns + tile.start])
            product = np.concatenate([product, products[rows, columns]])

            # Later tiles affect few users, so only re-rank the results of those users.
            is_changed = np.isin(user, active[rows], kind="table")
            unchanged = np.flatnonzero(~is_changed)
            changed = np.flatnonzero(is_changed)
            top_idx, new_rank = self._leaders(
                user[changed], item[changed], product[changed], k
            )
            keep_idx = np.concatenate([unchanged, changed[top_idx]])
            rank = np.concatenate([rank[unchanged], new_rank])
            user = user[keep_idx]
            item = item[keep_idx]
            product = product[keep_idx]
            is_kth = rank == k[user]
            min_score[user[is_kth]] = product[is_kth] + self._bonus[item[is_kth]]
            kth_key[user[is_kth]] = self._key_order[item[is_kth]]
        order = np.argsort(user, kind="stable")
        return user[order], item[order], product[order], rank[order]

    def _contenders(
        self, scores: np.ndarray, min_score: np.ndarray, max_k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of a tile's top-k candidates, including ties."""
        if np.isneginf(min_score).any() and max_k < scores.shape[1]:
            min_score = np.maximum(
                min_score, np.partition(scores, -max_k, axis=1)[:, -max_k]
            )
        return np.nonzero(
            scores >= np.maximum(min_score - self._slack, _LOWEST_SCORE)[:, None]
        )

    def _leaders(
        self, user: np.ndarray, item: np.ndarray, product: np.ndarray, k: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ranks of the candidates in each user's top-k."""
        order = np.lexsort(
            (self._key_order[item], -self._rounded(product + self._bonus[item]), user)
        )
        counts = np.bincount(user, minlength=len(k))
        rank = np.arange(1, len(order) + 1) - np.repeat(
            np.cumsum(counts) - counts, counts
        )
        in_top_k = rank <= np.repeat(k, counts)
        return order[in_top_k], rank[in_top_k]

    def _rounded(self, scores: np.ndarray) -> np.ndarray:
        return np.round(scores, self._decimals)


def prune_candidates(candidates: pa.RecordBatch, decimals: int) -> pa.RecordBatch:
    """Keep each user's top-k among candidates from several blocks. ``rank`` is not recomputed."""
    users = np.asarray(
        candidates["reviewer_id"].dictionary_encode("encode").indices, dtype=np.int64
    )
    k = np.asarray(candidates["wanted"])
    scores = np.rint(np.asarray(candidates["score"]) * 10.0**decimals)
    group_ids = users << 32 | k
    sort_keys = pa.table(
        {"list": group_ids, "score": -scores, "item": candidates["item"]}
    )
    order = np.asarray(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
    rank_in_group = np.arange(len(order)) - np.searchsorted(
        group_ids[order], group_ids[order]
    )
    return candidates.take(order[rank_in_group < k[order]])


def score_upper_bounds(
    user_norms: np.ndarray, item_norms: np.ndarray, bonus: np.ndarray
) -> np.ndarray:
    """Return a per-user upper bound on the scores of items with the given norms and bonuses."""
    order = np.lexsort((-bonus, -item_norms))
    # Only the Pareto frontier matters: an item with a smaller norm and no higher bonus cannot raise the bound.
    frontier = order[
        np.concatenate(
            [[True], bonus[order][1:] > np.maximum.accumulate(bonus[order])[:-1]]
        )
    ]
    return (
        user_norms[:, None] * item_norms[frontier] * (1 + 1e-9) + bonus[frontier]
    ).max(axis=1)


def _tiles(num_items: int) -> Iterator[slice]:
    """Yield tile slices, starting small: the sooner the top-k fills up, the more can be pruned."""
    start = 0
    while start < num_items:
        stop = min(num_items, start + min(max(start, INITIAL_TILE_SIZE), MAX_TILE_SIZE))
        yield slice(start, stop)
        start = stop
