"""Mappings from the library's column names to the keys used in documents and sample files.

Sites migrated from a Dutch single-site setup have documents, sample files and dashboards with Dutch keys.
Passing ``DUTCH`` to a reader or writer keeps all three compatible.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Maps a column name to the key written in files. Unmapped names pass through unchanged."""

    translations: Mapping[str, str] = field(default_factory=dict)

    def __getitem__(self, name: str) -> str:
        return self.translations.get(name, name)


ENGLISH = Vocabulary()

# The keys of Dutch documents and the headers of Dutch sample files.
DUTCH = Vocabulary(
    {
        "generated_on": "gegenereerd_op",
        "site": "locatie",
        "name": "naam",
        "daily": "data",
        "samples": "metingen",
        "forecast": "voorspelling",
        "day": "datum",
        "precip_mm": "neerslag_mm",
        "precip_hours": "neerslag_uren",
        "rain_mm": "regen_mm",
        "snow_cm": "sneeuw_cm",
        "showers_mm": "buien_mm",
        "temp_mean_c": "temp_gemiddeld_c",
        "wind_max_kmh": "windsnelheid_max_kmh",
        "wind_dir_deg": "windrichting_graden",
        "sunshine_hours": "zonneschijn_uur",
        "cloud_pct": "bewolking_pct",
        "precip_peak_mm_h": "neerslag_max_mm_per_uur",
        "discharge_mean": "kanaal_afvoer_gem",
        "discharge_max": "kanaal_afvoer_max",
        "discharge_min": "kanaal_afvoer_min",
        "level_mean": "kanaal_peil_gem",
        "level_max": "kanaal_peil_max",
        "upstream_level_mean": "ruisbroek_opw_peil_gem",
        "upstream_level_max": "ruisbroek_opw_peil_max",
        "downstream_level_mean": "ruisbroek_afw_peil_gem",
        "downstream_level_max": "ruisbroek_afw_peil_max",
        "precip_24h_mm": "neerslag_24u_mm",
        "precip_48h_mm": "neerslag_48u_mm",
        "precip_72h_mm": "neerslag_72u_mm",
        "focus_temp_c": "ss_watertemp_c",
        "focus_ecoli": "ss_ecoli",
        "focus_enterococci": "ss_enterococcen",
        "cyano_observed": "cyano_observatie",
        "microcystins_ug_l": "cyano_microcystins",
        "ref1_temp_c": "ref1_watertemp_c",
        "ref1_enterococci": "ref1_enterococcen",
        "ref2_temp_c": "ref2_watertemp_c",
        "ref2_enterococci": "ref2_enterococcen",
        "ref3_temp_c": "ref3_watertemp_c",
        "ref3_enterococci": "ref3_enterococcen",
        "notes": "notities",
        "wind_dir_label": "windrichting_naam",
        "precip_prob_pct": "neerslag_kans_pct",
        "weather_code": "weathercode",
    }
)

VOCABULARIES = {"en": ENGLISH, "nl": DUTCH}
