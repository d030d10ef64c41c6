-- uses: catalog_discovery_run, annotation_agreement, judged_annotations
WITH addenda AS (
    FROM annotation_addenda
    QUALIFY row_number() OVER (PARTITION BY database_name, table_name ORDER BY written_at DESC, addendum_id DESC) = 1
), annotated AS (
    SELECT database_name, table_name, doc, doc -> 'description' AS about, addendum_id, quirks, relationships AS links
    FROM annotation_agreement JOIN judged_annotations USING (response_id)
    JOIN catalog_discovery_run USING (database_name, table_name) LEFT JOIN addenda USING (database_name, table_name)
    WHERE updated_by != 'human'
), listed AS (
    SELECT database_name, table_name, d.concept, c.summary AS stored_summary, doc, about, addendum_id, [
        coalesce(list_aggregate(items, 'string_agg', '|'), '') FOR items IN [
            (about -> 'key_facts')::TEXT[], (about -> 'computable_metrics')::TEXT[],
            (about -> 'not_computable')::TEXT[], quirks,
            IF(addendum_id IS NULL,
               [nullif(r.to_table, '') || ':' || nullif(r.on_column, '') FOR r IN c.relationships],
               [nullif(r.to_table, '') || ':' || nullif(r.on_column, '') FOR r IN links])
        ]] AS lists
    FROM catalog_discovery_run d LEFT JOIN table_catalog c USING (database_name, table_name)
    LEFT JOIN annotated USING (database_name, table_name)
    WHERE NOT d.retired
)
SELECT database_name, table_name, concept,
    coalesce(nullif(doc ->> 'summary', ''), about ->> 'what_it_is', stored_summary) AS summary,
    doc ->> 'grain' AS grain, about ->> 'what_it_is' AS what_it_is, about ->> 'purpose' AS purpose,
    about ->> 'when_to_use' AS when_to_use, about ->> 'when_not_to_use' AS when_not_to_use,
    IF(doc IS NULL, NULL, lists[1]) AS key_facts, IF(doc IS NULL, NULL, lists[2]) AS computable_metrics,
    IF(doc IS NULL, NULL, lists[3]) AS not_computable, IF(addendum_id IS NULL, NULL, lists[4]) AS quirks,
    lists[5] AS relationships
FROM listed
