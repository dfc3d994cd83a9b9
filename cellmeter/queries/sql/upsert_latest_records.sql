SELECT flow_id, phone, started_at, up_flow, down_flow, received_at, first_received_at FROM latest_versions
