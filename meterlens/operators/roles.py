"""Mapping of daily table columns to their roles in feature engineering."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from meterlens.config import TARGET
from meterlens.functions import names


@dataclass(frozen=True)
class MeterRoles:
    """Column names by role. A role with no matching column is empty, and its features are skipped."""

    target: str = TARGET
    areas: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    volumes: tuple[str, ...] = ()
    goals: tuple[str, ...] = ()
    other_services: str | None = None
    compressor: str | None = None
    condenser_water: str | None = None
    machine_room: str | None = None

    @classmethod
    def from_names(cls, metrics: Mapping[str, str]) -> "MeterRoles":
        """Infer roles from each column's spreadsheet name. Single-column roles use the first match.

        If an area was totalled at ingestion over all meters of each plant, only that total column is used.
        """

        def find_all(rule: names.NameRule) -> tuple[str, ...]:
            return tuple(
                column for column, metric in metrics.items() if rule.matches(metric)
            )

        def find_first(rule: names.NameRule) -> str | None:
            return next(iter(find_all(rule)), None)

        def find_by_heading(heading: str) -> str | None:
            expected_metric = f"{names.ENERGY_SHEET}_{heading}"
            return next(
                (
                    column
                    for column, metric in metrics.items()
                    if metric == expected_metric
                ),
                None,
            )

        def find_area_columns(area: str) -> tuple[str, ...]:
            total_columns = tuple(
                column
                for column, metric in metrics.items()
                if metric == f"{area}_total"
            )
            return total_columns or find_all(names.AREA_RULES[area])

        target = find_by_heading(names.TARGET_HEADING) or find_first(
            names.REFRIGERATION
        )
        if target is None:
            raise ValueError(
                "no meter is named as refrigeration energy, so there is nothing to forecast"
            )
        return cls(
            target=target,
            areas={
                area: columns
                for area in names.AREAS
                if (columns := find_area_columns(area))
            },
            volumes=find_all(names.VOLUME),
            goals=find_all(names.GOAL),
            other_services=find_by_heading(names.OTHER_SERVICES_HEADING),
            compressor=find_first(names.COMPRESSOR),
            condenser_water=find_first(names.CONDENSER_WATER),
            machine_room=find_by_heading(names.MACHINE_ROOM_HEADING),
        )

    def among(self, columns: Collection[str]) -> "MeterRoles":
        """Return a copy restricted to the given columns. The target is always kept."""

        def filter_available(group: tuple[str, ...]) -> tuple[str, ...]:
            return tuple(name for name in group if name in columns)

        single_column_roles = (
            self.other_services,
            self.compressor,
            self.condenser_water,
            self.machine_room,
        )
        return MeterRoles(
            self.target,
            {
                area: filter_available(group)
                for area, group in self.areas.items()
                if filter_available(group)
            },
            filter_available(self.volumes),
            filter_available(self.goals),
            *(name if name in columns else None for name in single_column_roles),
        )


# The roles that the name rules produce for the columns of the `plant_days` table.
STANDARD_ROLES = MeterRoles(
    areas={
        "Elaboracion": ("elaboracion_kw",),
        "Envasado": ("envasado_kw", "envasado_latas_kw"),
        "Bodega": ("bodega_kw", "bombas_bodega_kw"),
        "Cocina": ("cocina_kw",),
        "Servicios": ("servicios_kw",),
    },
    volumes=("hl_envasado", "hl_filtrado"),
    goals=("meta_frio", "kpi_ee_planta", "kpi_agua_planta"),
    other_services="resto_serv_kw",
    compressor="mycom_7_kw",
    condenser_water="agua_cond",
    machine_room="sala_maq_kw",
)
