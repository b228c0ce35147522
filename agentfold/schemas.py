"""Declared layout of the agent inventory tables.

Each table lives in one of three layers (raw, core, curated), has a fixed
column list and, except for ``agent_resource``, is partitioned by the UTC day
of one timestamp column.  The registry below drives table creation, column
conforming and the integrity audit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

RAW, CORE, CURATED = "raw", "core", "curated"

# Column lists of the 25 tables, in declared order (Spark DDL schema strings).
_DDL = {
    "agent_card_json": (RAW, "ingested_at", """
        ingest_id string, source_file_name string, source_file_path string, source_system string, agent_id string,
        card_version string, payload_json_text string, payload_hash string, ingestion_run_id string,
        ingested_at timestamp, is_valid_json boolean, load_status string, load_error_message string"""),
    "ingestion_log": (RAW, "created_at", """
        ingestion_run_id string, pipeline_name string, pipeline_version string, source_system string,
        file_count bigint, record_count bigint, success_count bigint, failure_count bigint, started_at timestamp,
        completed_at timestamp, status string, error_summary string, created_at timestamp"""),
    "agents": (CORE, "created_ts", """
        agent_id string, agent_name string, agent_description string, protocol_version string,
        preferred_transport string, supports_auth_ext_card boolean, card_version string, source_hash string,
        source_system string, record_hash string, valid_from_ts timestamp, valid_to_ts timestamp,
        is_current boolean, created_ts timestamp, updated_ts timestamp, agent_internal_id string"""),
    "agent_ai_models": (CORE, "created_ts", """
        ai_model_id string, agent_id string, model_name string, model_provider string, model_version string,
        model_type string, is_primary_model boolean, usage_role string, created_ts timestamp,
        updated_ts timestamp, owner string, department_executive string, description string,
        agent_internal_id string"""),
    "agent_ai_use_cases": (CORE, "created_ts", """
        agent_id string, identifier string, name string, description string, proposed_by string, owner string,
        function string, problem_statement string, expected_benefits string, priority string, status string,
        created_ts timestamp, updated_ts timestamp, agent_internal_id string,
        agent_risk_exposure_are decimal(10,2), no_of_associated_agents int,
        inherent_risk_classification string, residual_risk_classification string, agent_risk_tier_art string,
        blended_risk_score decimal(10,2), inherent_risk_classification_score decimal(10,2),
        residual_risk_classification_score decimal(10,2), solution_approach string"""),
    "agent_business_applications": (CORE, "created_ts", """
        business_application_id string, agent_id string, application_name string, application_type string,
        owning_team string, business_owner string, environment_name string, criticality string,
        integration_role string, created_ts timestamp, updated_ts timestamp, agent_internal_id string"""),
    "agent_business_processes": (CORE, "created_ts", """
        business_process_id string, agent_id string, process_name string, process_stage string,
        process_owner string, business_function string, criticality string, integration_role string,
        created_ts timestamp, updated_ts timestamp, agent_internal_id string"""),
    "agent_configurations": (CORE, "created_ts", """
        agent_id string, access_scope string, memory_type string, data_freshness_policy string,
        autonomy_level string, reasoning_model string, human_in_the_loop_flag boolean, execution_mode string,
        record_hash string, valid_from_ts timestamp, valid_to_ts timestamp, is_current boolean,
        created_ts timestamp, updated_ts timestamp, agent_internal_id string"""),
    "agent_controls": (CORE, "created_ts", """
        agent_id string, identifier string, name string, objective string, domain string, created_ts timestamp,
        updated_ts timestamp, agent_internal_id string"""),
    "agent_data_sources": (CORE, "created_ts", """
        agent_id string, access_level string, contains_pii boolean, contains_phi boolean, contains_pci boolean,
        created_ts timestamp, updated_ts timestamp, relationship_id string, parent_relationship_id string,
        source_object_id string, source_object_domain string, source_object_name string,
        source_object_type string, target_object_id string, target_object_domain string,
        target_object_name string, target_object_type string, agent_internal_id string"""),
    "agent_governance_events": (CORE, "created_ts", """
        governance_event_id string, agent_id string, event_type string, event_ts timestamp, actor_name string,
        status string, notes string, created_ts timestamp, agent_internal_id string"""),
    "agent_guardrails": (CORE, "created_ts", """
        agent_id string, name string, description string, model string, created_ts timestamp,
        updated_ts timestamp, agent_internal_id string"""),
    "agent_identifications": (CORE, "created_ts", """
        agent_id string, goal_orientation string, role string, instruction string, owner string,
        environment string, tags array<string>, governance_status string, reviewer string, cost_center string,
        is_current boolean, created_ts timestamp, updated_ts timestamp, agent_internal_id string"""),
    "agent_knowledge_sources": (CORE, "created_ts", """
        agent_id string, identifier string, name string, access_mechanism string, description string,
        source_type string, connection_string string, format string, refresh_frequency string,
        is_sensitive boolean, owner string, status string, created_ts timestamp, updated_ts timestamp,
        agent_internal_id string"""),
    "agent_llm_models": (CORE, "created_ts", """
        agent_id string, name string, version_number string, created_ts timestamp, updated_ts timestamp,
        agent_internal_id string"""),
    "agent_mcp_servers": (CORE, "created_ts", """
        agent_id string, name string, url string, version_number string, status string,
        last_updated_ts timestamp, created_ts timestamp, updated_ts timestamp, agent_internal_id string,
        identifier string, source_hash string"""),
    "agent_memories": (CORE, "created_ts", """
        agent_id string, identifier string, name string, type string, status string, description string,
        created_ts timestamp, updated_ts timestamp, agent_internal_id string"""),
    "agent_physical_ai": (CORE, "created_ts", """
        agent_id string, identifier string, name string, type string, sensory_input_source string,
        created_ts timestamp, updated_ts timestamp, agent_internal_id string"""),
    "agent_prompt_templates": (CORE, "created_ts", """
        agent_id string, identifier string, name string, description string, created_ts timestamp,
        updated_ts timestamp, agent_internal_id string, mcp_server_id string, arguments string"""),
    "agent_regulations_or_frameworks": (CORE, "created_ts", """
        agent_id string, name string, type string, regulatory_authority string, jurisdiction string,
        requirement string, created_ts timestamp, updated_ts timestamp, agent_internal_id string"""),
    "agent_resource": (CORE, None, """
        identifier string, mcp_server_id string, name string, description string, uri_template string,
        mime_type string, type string, tags string, version string, created_ts timestamp,
        updated_ts timestamp"""),
    "agent_risk_assessments": (CORE, "created_ts", """
        risk_assessment_id string, agent_id string, assessment_name string, assessor_name string,
        assessment_ts timestamp, blended_risk_score decimal(10,2), blended_risk_class string,
        aivss_score decimal(10,2), aivss_class string, regulatory_risk_score decimal(10,2),
        regulatory_risk_class string, state_name string, record_hash string, valid_from_ts timestamp,
        valid_to_ts timestamp, is_current boolean, created_ts timestamp, updated_ts timestamp,
        agent_internal_id string, summary string"""),
    "agent_tools": (CORE, "created_ts", """
        tool_id string, agent_id string, tool_name string, tool_description string,
        delegation_possible boolean, allowed_delegates string, input_schema_json_text string,
        output_schema_json_text string, default_config_json_text string, created_ts timestamp,
        updated_ts timestamp, agent_internal_id string, mcp_server_id string"""),
    "agent_360": (CURATED, "snapshot_ts", """
        agent_id string, agent_name string, agent_description string, autonomy_level string,
        memory_type string, reasoning_model string, tool_count bigint, data_source_count bigint,
        business_application_count bigint, business_process_count bigint, ai_model_count bigint,
        primary_ai_model_name string, primary_ai_model_provider string, contains_pii boolean,
        contains_phi boolean, contains_pci boolean, latest_risk_score decimal(10,2), latest_risk_class string,
        latest_event_status string, snapshot_ts timestamp, agent_internal_id string, summary string"""),
    "agent_risk_dashboard": (CURATED, "snapshot_ts", """
        agent_id string, agent_internal_id string, agent_name string, assessment_ts timestamp,
        blended_risk_score decimal(10,2), blended_risk_class string, aivss_score decimal(10,2),
        aivss_class string, regulatory_risk_score decimal(10,2), regulatory_risk_class string,
        state_name string, primary_ai_model_name string, business_application_count bigint,
        business_process_count bigint, snapshot_ts timestamp"""),
}


@dataclass(frozen=True)
class TableSpec:
    name: str
    layer: str
    day_of: str | None
    ddl: str

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


TABLES: dict[str, TableSpec] = {
    name: TableSpec(name, layer, day_of, " ".join(ddl.split()))
    for name, (layer, day_of, ddl) in _DDL.items()
}


def spec(name: str) -> TableSpec:
    return TABLES[name]


def layer_of(name: str) -> str:
    return TABLES[name].layer
