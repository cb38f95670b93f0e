"""Forecast error metrics as SQL aggregate expressions."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Errors:
    """Error metrics for one prediction column. Rows with a null prediction are excluded.

    ``weight`` is a frequency weight: the number of identical rows that each row represents.
    """

    prediction: str = "prediction"
    label: str = "label"
    weight: str | None = None

    @property
    def n_rows(self) -> str:
        """Number of rows that have a prediction."""
        return f"coalesce(sum({self._counted(self.weight or '1')}), 0)"

    @property
    def rmse(self) -> str:
        """Root mean squared error."""
        return f"sqrt({self._mean_squared})"

    @property
    def mae(self) -> str:
        """Mean absolute error."""
        return self._mean(f"abs({self.prediction} - {self.label})")

    @property
    def r2(self) -> str:
        """Coefficient of determination; negative if worse than predicting the mean label.

        Constant labels have no variance to explain: a perfect fit then scores 1 and any other 0.
        """
        label = self._counted(f"double({self.label})")
        variance = f"var_pop({label})"
        if self.weight:
            variance = (
                f"({self._mean(f'{label} * {label}')} - pow({self._mean(label)}, 2))"
            )
        return f"""CASE
            WHEN min({label}) = max({label}) THEN IF({self._mean_squared} = 0, 1D, 0D)
            ELSE 1 - {self._mean_squared} / {variance}
        END"""

    def figures(self) -> dict[str, str]:
        """Return the row count, RMSE, MAE and R2 expressions, keyed by column name."""
        return {
            "n_rows": self.n_rows,
            "rmse": self.rmse,
            "mae": self.mae,
            "r2": self.r2,
        }

    def in_split(self, split: str) -> "Errors":
        """Return the same metrics restricted to one split."""
        return Errors(
            f"IF(split = '{split}', {self.prediction}, NULL)", self.label, self.weight
        )

    @property
    def _mean_squared(self) -> str:
        error = f"({self.prediction} - {self.label})"
        return self._mean(f"{error} * {error}")

    def _mean(self, value: str) -> str:
        if not self.weight:
            return f"avg({value})"
        return f"(sum({self.weight} * {value}) / sum({self._counted(self.weight)}))"

    def _counted(self, value: str) -> str:
        return f"IF({self.prediction} IS NULL, NULL, {value})"
