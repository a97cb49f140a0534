WITH routed AS {{briefing_routes}}
FROM {{template_texts}}
