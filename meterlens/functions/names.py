"""The rules that tell a meter's role from its name, `sheet_heading`."""

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit


@dataclass(frozen=True)
class NameRule:
    """Substring tests that work alike on a column's name and on names held in a column.

    A name matches if it holds every word of `all_of`, a word of each group in `any_of`
    and no word of `none_of`. Only ASCII case is ever ignored.
    """

    all_of: tuple[str, ...] = ()
    any_of: tuple[tuple[str, ...], ...] = ()
    none_of: tuple[str, ...] = ()
    ignore_case: bool = False

    def _tests(self) -> list[tuple[str, bool]]:
        """Each pattern to look for, and whether it has to be found."""
        groups = [((word,), True) for word in self.all_of]
        groups += [(words, True) for words in self.any_of]
        groups += [((word,), False) for word in self.none_of]
        flags = "(?i)" if self.ignore_case else ""
        return [
            (flags + "|".join(map(re.escape, words)), wanted)
            for words, wanted in groups
        ]

    def matches(self, name: str) -> bool:
        """Apply the rule to one name."""
        return all(
            bool(re.search(pattern, name, re.ASCII)) == wanted
            for pattern, wanted in self._tests()
        )

    def on(self, name: Column) -> Column:
        """Apply the rule to a column of names."""
        found = [
            name.rlike(pattern) if wanted else ~name.rlike(pattern)
            for pattern, wanted in self._tests()
        ]
        return reduce(and_, found) if found else lit(True)


# The words by which the plants' spreadsheets name areas, units and kinds of meter.
AREAS = ("Elaboracion", "Envasado", "Bodega", "Cocina", "Servicios")
ENERGY_UNIT = "(Kw)"
AREA_RULES = {area: NameRule(all_of=(area, ENERGY_UNIT)) for area in AREAS}
AREA_TOTALS = {f"{area}_total": rule for area, rule in AREA_RULES.items()}
REFRIGERATION = NameRule(all_of=("Frio", ENERGY_UNIT))
VOLUME = NameRule(all_of=("Hl ",), none_of=("Most",))
GOAL = NameRule(
    any_of=(("meta", "kpi", "objetivo"), ("frio", "ee", "planta")), ignore_case=True
)
COMPRESSOR = NameRule(all_of=("Mycom 7",))
CONDENSER_WATER = NameRule(all_of=("agua", "cond"), ignore_case=True)
UNNAMED = NameRule(all_of=("unnamed",), ignore_case=True)
CUMULATIVE = NameRule(none_of=("/", "meta", "objetivo"), ignore_case=True)

# The meters that are known by their exact place.
ENERGY_SHEET = "Consolidado EE"
TARGET_HEADING = "Frio (Kw)"
OTHER_SERVICES_HEADING = "Resto Serv (Kw)"
MACHINE_ROOM_HEADING = "Sala Maq (Kw)"


def metric_name(sheet: Column, heading: Column) -> Column:
    """A meter's full name, which keeps equal headings of different sheets apart."""
    return concat(sheet, lit("_"), heading)
