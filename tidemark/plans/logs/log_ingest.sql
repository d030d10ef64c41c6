-- uses: parsed_lines
SELECT log_id, ts, kind, service_name, trace, line_type, message, status, endpoint, latency_s FROM parsed_lines
