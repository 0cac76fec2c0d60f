"""Immutable job configuration: vocabularies, windows and model settings.

Every operator takes an :class:`AEConfig`; the defaults below are the demo
vocabularies of the adverse-event risk workflow and are not fit for clinical
decisions. Users extend extraction by passing their own vocabularies.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping

DAY_US = 86_400 * 1_000_000

# Drugs tracked in the regimen flags and by the drug matcher (case as configured).
DEFAULT_DRUGS: tuple[str, ...] = (
    "Cisplatin", "Paclitaxel", "Pembrolizumab", "Letrozole", "Trastuzumab", "Oxaliplatin",
)

# Surface form (lower case) -> adverse-event concept. Every key is also a phrase
# of the adverse-event matcher.
DEFAULT_AE_SYNONYMS: Mapping[str, str] = MappingProxyType({
    "n/v": "Nausea/Vomiting",
    "nausea": "Nausea/Vomiting",
    "vomiting": "Nausea/Vomiting",
    "emesis": "Nausea/Vomiting",
    "fatigue": "Fatigue",
    "tiredness": "Fatigue",
    "low white count": "Neutropenia",
    "neutropenia": "Neutropenia",
    "low platelets": "Thrombocytopenia",
    "thrombocytopenia": "Thrombocytopenia",
    "diarrhea": "Diarrhea",
    "loose stools": "Diarrhea",
    "rash": "Rash",
    "skin rash": "Rash",
    "neuropathy": "Neuropathy",
    "tingling": "Neuropathy",
    "numbness": "Neuropathy",
    "pneumonitis": "Pneumonitis",
    "mucositis": "Mucositis",
    "mouth sores": "Mucositis",
    "anemia": "Anemia",
    "low hemoglobin": "Anemia",
    "low hgb": "Anemia",
})

# Severity phrase -> CTCAE grade it denotes.
DEFAULT_SEVERITY_TERMS: Mapping[str, int] = MappingProxyType({
    "grade 1": 1, "g1": 1, "mild": 1,
    "grade 2": 2, "g2": 2, "moderate": 2,
    "grade 3": 3, "g3": 3, "severe": 3,
    "grade 4": 4, "g4": 4, "life-threatening": 4,
    "grade 5": 5, "g5": 5, "death": 5,
})

# NegEx-style negation vocabularies (Chapman et al., 2001), kept small on purpose.
DEFAULT_PRE_NEGATIONS: tuple[str, ...] = (
    "no", "not", "denies", "denied", "without", "negative for", "free of",
)
DEFAULT_POST_NEGATIONS: tuple[str, ...] = ("ruled out", "unlikely")
DEFAULT_PSEUDO_NEGATIONS: tuple[str, ...] = ("no change", "no increase", "not only")
DEFAULT_SCOPE_TERMINATORS: tuple[str, ...] = (".", "!", "?", "but", "however", "although", "except")

# Random-search space of the gradient-boosted tree model.
DEFAULT_SEARCH_SPACE: Mapping[str, tuple] = MappingProxyType({
    "n_trees": (100, 200, 300, 500),
    "learning_rate": (0.01, 0.02, 0.05, 0.1),
    "max_leaves": (15, 31, 61),
    "max_depth": (-1, 5, 10, 15),
    "feature_share": (0.7, 0.8, 0.9, 1.0),
    "row_share": (0.7, 0.8, 0.9, 1.0),
    "l1_penalty": (0.0, 0.01, 0.1, 1.0),
    "l2_penalty": (0.0, 0.01, 0.1, 1.0),
})


@dataclass(frozen=True)
class AEConfig:
    """All tunable parameters of the adverse-event jobs."""

    drugs: tuple[str, ...] = DEFAULT_DRUGS
    ae_synonyms: Mapping[str, str] = field(default_factory=lambda: DEFAULT_AE_SYNONYMS)
    severity_terms: Mapping[str, int] = field(default_factory=lambda: DEFAULT_SEVERITY_TERMS)
    pre_negations: tuple[str, ...] = DEFAULT_PRE_NEGATIONS
    post_negations: tuple[str, ...] = DEFAULT_POST_NEGATIONS
    pseudo_negations: tuple[str, ...] = DEFAULT_PSEUDO_NEGATIONS
    scope_terminators: tuple[str, ...] = DEFAULT_SCOPE_TERMINATORS
    negation_enabled: bool = True
    # Entity labels that a user's own model may give to adverse events and to drugs.
    ae_labels: tuple[str, ...] = ("AE", "ADVERSE_EVENT", "SYMPTOM")
    drug_labels: tuple[str, ...] = ("DRUG", "CHEMICAL")

    # Severity linking distances, in tokens.
    link_after_max: int = 4
    link_before_max: int = 2

    # Time windows, in days.
    lookback_days: int = 90
    recent_days: int = 14
    outcome_days: int = 30
    severe_grade: int = 3
    high_grade: int = 4
    tracked_concept: str = "Nausea/Vomiting"

    # Widest time slice that splits one patient's timeline across tasks, and the
    # rows one slice of the densest patient should hold (narrower slices then).
    slice_days: int = 28
    slice_target_rows: int = 2_000_000

    # Model settings.
    seed: int = 42
    test_share: float = 0.2
    n_folds: int = 5
    n_search: int = 25
    search_space: Mapping[str, tuple] = field(default_factory=lambda: DEFAULT_SEARCH_SPACE)
    # Most training rows that serve the model search; the refit uses all of them.
    search_rows: int = 200_000

    # Report sizes.
    top_ae: int = 15
    top_drugs: int = 5
    top_ae_matrix: int = 10
    top_shap: int = 20
    calibration_bins: int = 10
    sample_size: int = 20
    sample_min_rows: int = 50

    @property
    def drug_phrases(self) -> tuple[str, ...]:
        return tuple(d.lower() for d in self.drugs)

    @property
    def grades(self) -> tuple[int, ...]:
        return tuple(sorted(set(int(g) for g in self.severity_terms.values())))


DEFAULT_CONFIG = AEConfig()
