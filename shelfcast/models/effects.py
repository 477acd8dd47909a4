"""Additive product and client effects on log demand.

Raw means are confounded: a product's mean is inflated if large clients buy it, and a client's mean
is inflated if it buys popular products. Fitting ``mean + product effect + client effect`` separates
the two and supports forecasts for unseen product-client pairs.

The model is a ridge regression with one coefficient per product and per client. Given the product
effects, each client effect is a regularized mean. Eliminating the client effects leaves a system in
the product effects alone, which is solved by conjugate gradients with the row counts as the
preconditioner. History is aggregated once into product-client pairs, which stay partitioned by
client. Each iteration is then one pass over the pairs and shuffles only per-product sums.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import PAIR, PREDICTION
from shelfcast.functions.demand import to_log
from shelfcast.functions.keys import all_not_null
from shelfcast.operators.lookups import Lookup, apply_lookups
from shelfcast.sources.scratch import materialize

log = logging.getLogger(__name__)

PRODUCT, CLIENT = PAIR


@dataclass(frozen=True)
class EffectsModel:
    """The global ``mean``, plus ``n_rows`` and ``effect`` for each product and each client."""

    mean: float | None
    products: DataFrame
    clients: DataFrame

    @classmethod
    def fit(
        cls,
        history: DataFrame,
        penalty: float = 2.0,
        tolerance: float = 5e-5,
        max_iter: int = 200,
    ) -> EffectsModel:
        """Minimize the squared error plus ``penalty`` times the sum of all squared effects.

        The fit converges when refitting any single effect would change it by less than
        ``tolerance``. Rows with a null product or client are excluded.
        """
        if penalty <= 0:
            raise ValueError(f"penalty must be positive, got {penalty}")
        pairs_df = materialize(
            history.filter(all_not_null(PAIR))
            .groupBy(*PAIR)
            .agg(F.count("*").alias("n_rows"), F.sum(to_log()).alias("total"))
        )
        mean = pairs_df.agg(F.sum("total") / F.sum("n_rows")).first()[0]
        centered_df = pairs_df.withColumn(
            "total", F.col("total") - F.col("n_rows") * F.lit(mean)
        )
        partitioned_df = (
            centered_df.repartition(CLIENT).sortWithinPartitions(CLIENT).persist()
        )
        try:
            system = _RidgeSystem(partitioned_df, penalty)
            product_effects_df = system.solve(tolerance, max_iter)
            return cls(
                mean,
                product_effects_df,
                materialize(system.client_effects(product_effects_df)),
            )
        finally:
            partitioned_df.unpersist()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the log demand ``prediction``. Unseen products and clients have an effect of zero."""
        effect_cols = [f"{key}_effect" for key in PAIR]
        lookups = [
            Lookup(
                [key], effects_df.select(key, F.col("effect").alias(name)), {name: 0.0}
            )
            for key, name, effects_df in zip(
                PAIR, effect_cols, (self.products, self.clients)
            )
        ]
        prediction = sum(map(F.col, effect_cols), F.lit(self.mean))
        return (
            apply_lookups(df, lookups)
            .withColumn(PREDICTION, prediction)
            .drop(*effect_cols)
        )


@dataclass(frozen=True)
class _RidgeSystem:
    """The normal equations, represented by ``n_rows`` and the centered ``total`` of each pair."""

    pairs: DataFrame
    penalty: float

    def solve(self, tolerance: float, max_iter: int) -> DataFrame:
        """Solve for the product effects. The ``gap`` column holds the preconditioned residual."""
        residual = F.col("gap")
        direction = F.col("direction")
        matvec = F.col("response")
        preconditioner = F.col("n_rows") + self.penalty
        state_df = self._left_to_products(self.pairs, F.col("total"), "gap")
        state_df = state_df.withColumns({"direction": residual, "effect": F.lit(0.0)})
        for iteration in range(max_iter + 1):
            state_df = materialize(self._with_response(state_df))
            max_residual, sq_norm, curvature, cross_term, matvec_sq_norm = state_df.agg(
                F.max(F.abs(residual)),
                F.sum(preconditioner * residual * residual),
                F.sum(preconditioner * direction * matvec),
                F.sum(preconditioner * residual * matvec),
                F.sum(preconditioner * matvec * matvec),
            ).first()
            log.info("widest gap after %d steps: %s", iteration, max_residual)
            if max_residual is None or max_residual < tolerance:
                return state_df.select(PRODUCT, "n_rows", "effect")
            step_size = sq_norm / curvature
            next_sq_norm = (
                sq_norm
                - 2 * step_size * cross_term
                + step_size * step_size * matvec_sq_norm
            )
            next_residual = residual - step_size * matvec
            state_df = state_df.withColumns(
                {
                    "effect": F.col("effect") + step_size * direction,
                    "gap": next_residual,
                    "direction": next_residual + next_sq_norm / sq_norm * direction,
                }
            )
        raise RuntimeError(f"the effects did not converge in {max_iter} steps")

    def client_effects(self, product_effects_df: DataFrame) -> DataFrame:
        """Compute the optimal client effects for the given product effects."""
        pairs_df = Lookup(
            [PRODUCT], product_effects_df.select(PRODUCT, "effect")
        ).apply(self.pairs)
        residual = F.col("total") - F.col("n_rows") * F.col("effect")
        return self._shrunken_means(pairs_df, CLIENT, residual, "effect")

    def _with_response(self, state_df: DataFrame) -> DataFrame:
        """Add ``response``, the product of the preconditioned Schur complement and ``direction``."""
        n_rows = F.col("n_rows")
        direction = F.col("direction")
        pairs_df = Lookup([PRODUCT], state_df.select(PRODUCT, direction)).apply(
            self.pairs
        )
        error_term_df = self._left_to_products(
            pairs_df, n_rows * direction, "response"
        ).drop("n_rows")
        penalty_term = self.penalty * direction / (n_rows + self.penalty)
        joined_df = state_df.drop("response").join(error_term_df, PRODUCT)
        return joined_df.withColumn("response", F.col("response") + penalty_term)

    def _left_to_products(
        self, pairs_df: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        """Return the regularized mean of ``value`` per product, net of optimal client effects."""
        # Each client has one row per product here, regardless of its number of deliveries.
        client_window = Window.partitionBy(CLIENT)
        client_effect = F.sum(value).over(client_window) / (
            F.sum("n_rows").over(client_window) + self.penalty
        )
        residuals_df = pairs_df.withColumn(
            "rest", value - F.col("n_rows") * client_effect
        )
        return self._shrunken_means(residuals_df, PRODUCT, F.col("rest"), output_col)

    def _shrunken_means(
        self, pairs_df: DataFrame, key: str, value: Column, output_col: str
    ) -> DataFrame:
        mean = F.sum(value) / (F.sum("n_rows") + self.penalty)
        return pairs_df.groupBy(key).agg(
            F.sum("n_rows").alias("n_rows"), mean.alias(output_col)
        )
