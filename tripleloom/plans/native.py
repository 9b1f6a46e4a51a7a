"""The rule-table extraction flow over readable reports.

Routing picks each report's readable text; the texts are then hash-partitioned
by ``report_id`` once.  Segmentation, mention finding, cue matching and
scoring all group by keys that start with ``report_id``, so after that single
exchange they run partition-local.  Rule tables join by broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripleloom.operators import rules as R
from tripleloom.operators import sections as SC
from tripleloom.session import checkpoint_dir
from tripleloom.sources.documents import readable_texts


def partitioned_texts(reports: DataFrame) -> DataFrame:
    """``report_id, text`` of every readable report, hash-partitioned by report."""
    return readable_texts(reports).repartition("report_id")


@dataclass
class NativeRun:
    texts: DataFrame
    sections: DataFrame
    lines: DataFrame
    mentions: DataFrame
    relations: DataFrame
    literals: DataFrame
    measurements: DataFrame
    normalized: DataFrame

    @property
    def rule_triples(self) -> DataFrame:
        """Relations, literals and unit-normalised measurements in one table."""
        rel = self.relations.select(*R.RULE_COLS)
        lit = self.literals.select(*R.RULE_COLS)
        mea = self.normalized.select(*R.RULE_COLS)
        return rel.unionByName(lit).unionByName(mea)

    @property
    def scored(self) -> DataFrame:
        return R.score_confidence(self.rule_triples)


def native_run(reports: DataFrame, entity_aliases: DataFrame, predicate_cues: DataFrame,
               unit_aliases: DataFrame, materialize: bool = True) -> NativeRun:
    """``text_run`` of every readable report."""
    return text_run(partitioned_texts(reports), entity_aliases, predicate_cues, unit_aliases, materialize)


def text_run(texts: DataFrame, entity_aliases: DataFrame, predicate_cues: DataFrame, unit_aliases: DataFrame,
             materialize: bool = True) -> NativeRun:
    """Assemble the rule-extraction tables of texts ``(report_id, text)``, partitioned by ``report_id``.

    Relations, literals and measurements all read the sections and the resolved
    mentions.  With ``materialize`` both are computed once and checkpointed to
    the session's shared checkpoint folder, which also cuts their lineage, so
    the branches (and a lost executor) do not repeat segmenting and linking.
    """
    sections = SC.segment_sections(texts)
    if materialize:
        checkpoint_dir(sections.sparkSession)
        sections = sections.checkpoint(eager=True)
    lines = SC.section_lines(sections)
    mentions = R.mentions_with_lines(lines, entity_aliases)
    if materialize:
        mentions = mentions.checkpoint(eager=True)
    relations = R.extract_relations(mentions, predicate_cues)
    literals = R.extract_literals(lines, mentions, predicate_cues)
    measurements = R.extract_measurements(lines, mentions, predicate_cues, unit_aliases)
    normalized = R.normalize_units(measurements, unit_aliases)
    return NativeRun(texts, sections, lines, mentions, relations, literals, measurements, normalized)
