"""Gas model: the assumed costs of steps, builtins and storage writes."""

from dataclasses import dataclass
from decimal import Decimal

# Gas charged for one use of each priced builtin.
BUILTIN_GAS = {
    "pedersen_builtin": Decimal("0.32"),
    "range_check_builtin": Decimal("0.16"),
    "bitwise_builtin": Decimal("0.64"),
    "poseidon_builtin": Decimal("0.32"),
    "ecdsa_builtin": Decimal("20.48"),
    "ec_op_builtin": Decimal("10.24"),
    "keccak_builtin": Decimal("20.48"),
}


@dataclass(frozen=True)
class GasPrices:
    """Gas per compute step and per storage diff."""

    gas_per_step: Decimal = Decimal("0.01")
    gas_per_diff: Decimal = Decimal(1024)

    def __post_init__(self) -> None:
        for name in ("gas_per_step", "gas_per_diff"):
            price = Decimal(str(getattr(self, name)))
            if not price.is_finite() or price < 0:
                raise ValueError(f"{name} must be finite and not negative, not {price}")
            object.__setattr__(self, name, price)

    @property
    def ticks_per_gas(self) -> int:
        """The power of ten that scales the step, diff and builtin prices to integers."""
        prices = (self.gas_per_step, self.gas_per_diff, *BUILTIN_GAS.values())
        return 10 ** max(-price.as_tuple().exponent for price in prices)


DEFAULT_PRICES = GasPrices()
