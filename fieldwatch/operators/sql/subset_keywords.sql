-- The keywords of the AI subset and of the focus subset.
SELECT 'ai' AS list_name, unnest([
    'ai', 'llm', 'machine learning', 'deep learning', 'transformer', 'multimodal'
]) AS keyword
UNION ALL
SELECT 'focus', unnest([
    'evaluation', 'eval', 'benchmark', 'benchmarking', 'testing', 'metric', 'judge',
    'safety', 'alignment', 'robustness', 'reliability', 'hallucination', 'guardrail', 'monitoring',
    'agent', 'agents', 'multi-agent', 'autonomous', 'orchestration', 'tool use'
])
