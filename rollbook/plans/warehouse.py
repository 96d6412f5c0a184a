"""The warehouse: staging, long tables, dimensions, facts, snapshot and marts
wired together over one set of source tables.

Properties are built on first use and kept, so the dimensions a job needs are
numbered once per job however many models use them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.config import DEFAULT, Settings
from rollbook.plans import dimensions, facts, long, marts, snapshot, staging
from rollbook.sources.tables import SchoolTables


class Warehouse:
    def __init__(self, tables: SchoolTables, settings: Settings = DEFAULT):
        self.tables = tables
        self.settings = settings

    @property
    def spark(self):
        return self.tables.gradebook.sparkSession

    # Staging
    @cached_property
    def stg_attendance(self) -> DataFrame:
        return staging.stage_attendance(self.tables.attendance)

    @cached_property
    def stg_gradebook(self) -> DataFrame:
        return staging.stage_gradebook(self.tables.gradebook)

    @cached_property
    def stg_isat(self) -> DataFrame:
        return staging.stage_isat(self.tables.isat)

    # Long tables
    def grades_long(self, include_nulls: bool = False) -> DataFrame:
        return long.grades_long(self.stg_gradebook, include_nulls, self.settings.test_prefix)

    def attendance_long(self, include_nulls: bool = False) -> DataFrame:
        return long.attendance_long(self.stg_attendance, include_nulls)

    # Dimensions
    @cached_property
    def dim_student(self) -> DataFrame:
        return dimensions.dim_student(self.stg_gradebook, self.stg_isat)

    @cached_property
    def dim_course(self) -> DataFrame:
        return dimensions.dim_course(self.stg_gradebook)

    @cached_property
    def dim_section(self) -> DataFrame:
        return dimensions.dim_section(self.stg_gradebook, self.settings.options.unique_sections)

    @cached_property
    def dim_section_unique(self) -> DataFrame:
        return dimensions.dim_section(self.stg_gradebook, unique_sections=True)

    @cached_property
    def dim_assignment(self) -> DataFrame:
        return dimensions.dim_assignment(self.stg_gradebook, self.settings.test_prefix)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, self.settings.term)

    # Facts
    def fact_grade(self) -> DataFrame:
        return facts.fact_grade(
            self.stg_gradebook, self.dim_student, self.dim_course, self.dim_section,
            self.dim_assignment, self.dim_date, self.settings.test_prefix,
        )

    def fact_attendance(self) -> DataFrame:
        return facts.fact_attendance(
            self.stg_attendance, self.dim_student, self.dim_course, self.dim_section, self.dim_date
        )

    def fact_assessment(self) -> DataFrame:
        return facts.fact_assessment(self.stg_isat, self.dim_student)

    # Snapshot and marts
    def matched_enrollments(
        self, include_nulls: bool | None = None, unique_sections: bool | None = None
    ) -> snapshot.MatchedEnrollments:
        if unique_sections is None:
            unique_sections = self.settings.options.unique_sections
        section = self.dim_section_unique if unique_sections else self.dim_section
        return snapshot.matched_enrollments(
            self.stg_gradebook, self.stg_attendance, self.stg_isat,
            self.dim_student, self.dim_course, section, self.settings, include_nulls,
        )

    def snapshot(self, include_nulls: bool | None = None, unique_sections: bool | None = None) -> DataFrame:
        matched = self.matched_enrollments(include_nulls, unique_sections)
        return matched.multiplied().select(*snapshot.SNAPSHOT_COLUMNS)

    def matched_without_keys(self, unique_sections: bool | None = None) -> snapshot.MatchedEnrollments:
        """The matched enrollments for reports that use no surrogate key: the keys
        are NULL, so no dimension has to be numbered."""
        if unique_sections is None:
            unique_sections = self.settings.options.unique_sections
        no_key = F.lit(None).cast("long")
        return snapshot.matched_enrollments(
            self.stg_gradebook, self.stg_attendance, self.stg_isat,
            dimensions.student_rows(self.stg_gradebook, self.stg_isat).withColumn("student_key", no_key),
            self.stg_gradebook.select("course_id").distinct().withColumn("course_key", no_key),
            dimensions.section_rows(self.stg_gradebook, unique_sections).withColumn("section_key", no_key),
            self.settings,
        )

    def snapshot_without_keys(self, unique_sections: bool | None = None) -> DataFrame:
        return self.matched_without_keys(unique_sections).multiplied().select(*snapshot.SNAPSHOT_COLUMNS)

    def class_summary(self, unique_sections: bool | None = None) -> DataFrame:
        return marts.class_summary(self.snapshot_without_keys(unique_sections), self.settings.thresholds)

    def dashboard_rows_without_keys(self) -> DataFrame:
        return marts.dashboard_rows(self.snapshot_without_keys(), self.settings.thresholds)

    def dashboard(self, include_nulls: bool | None = None, severity_first: bool | None = None) -> DataFrame:
        if severity_first is None:
            severity_first = self.settings.options.severity_first
        return marts.student_dashboard(
            self.matched_enrollments(include_nulls), self.settings.thresholds, severity_first
        )

    def stored_models(self) -> dict[str, DataFrame]:
        """Dimensions, facts and the snapshot by the names they are published under."""
        return {
            "dim_student": self.dim_student,
            "dim_course": self.dim_course,
            "dim_section": self.dim_section,
            "dim_assignment": self.dim_assignment,
            "dim_date": self.dim_date,
            "fct_grade": self.fact_grade(),
            "fct_attendance": self.fact_attendance(),
            "fct_assessment": self.fact_assessment(),
            "fct_student_snapshot": self.snapshot(),
        }
