SELECT flow_id, phone, started_at, up_flow, down_flow, received_at FROM first_arrivals
