SELECT * EXCLUDE (search_text),
       regexp_matches(analysis_text, '(^|[^\p{L}\p{N}_])('
           || 'evaluation|benchmark|judge model|hallucination|factuality|rag evaluation|'
           || 'retrieval evaluation|robustness|red teaming|safety eval|alignment eval|'
           || 'automated eval'
           || ')($|[^\p{L}\p{N}_])') AS is_llm_eval,
       regexp_matches(analysis_text, '(^|[^\p{L}\p{N}_])('
           || 'ai safety|alignment|harmlessness|oversight|constitutional ai|red teaming|'
           || 'misuse|deception|control|model safety|risk|governance'
           || ')($|[^\p{L}\p{N}_])') AS is_ai_safety,
       regexp_matches(analysis_text, '(^|[^\p{L}\p{N}_])('
           || 'agent|agents|agentic|tool use|tool-use|planning|reasoning loop|'
           || 'multi-agent|autonomous workflow|task execution|web agent'
           || ')($|[^\p{L}\p{N}_])') AS is_agents,
       list_where(['llm_eval', 'ai_safety', 'agents'], [is_llm_eval, is_ai_safety, is_agents])
           AS topic_tags
FROM {{document_texts}}
