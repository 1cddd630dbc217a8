WITH said AS (
    SELECT conv_id, turn,
           replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
               CASE WHEN trim(role) <> '' THEN trim(role) ELSE 'unnamed' END,
               '%', '%25'), '_', '%5F'), ' ', '_'), chr(9), '%09'), chr(10), '%0A'), chr(11), '%0B'), chr(12), '%0C'),
               chr(13), '%0D'), '<', '%3C'), '>', '%3E'), '|', '%7C') AS speaker,
           regexp_replace(coalesce(text, ''), '<\|(im_start|im_end)\|>', '<\1>', 'g') AS text
    FROM conversations
), speakers AS (
    SELECT DISTINCT conv_id, speaker AS perspective FROM said WHERE speaker <> 'system'
), cast_roles AS (
    SELECT said.*, perspective,
           CASE speaker WHEN 'system' THEN 'system' WHEN perspective THEN 'assistant' ELSE 'user' END AS role
    FROM said JOIN speakers ON said.conv_id IS NOT DISTINCT FROM speakers.conv_id
), heads AS (
    SELECT *, '<|im_start|>' || role || CASE role WHEN 'user' THEN ' name=' || speaker ELSE '' END || chr(10) AS head
    FROM cast_roles
)
SELECT conv_id, perspective, turn, role, speaker, head || text || '<|im_end|>' || chr(10) AS rendered,
       CASE role WHEN 'assistant' THEN length(head) ELSE 0 END AS mask_start,
       CASE role WHEN 'assistant' THEN length(head) + length(text) + 10 ELSE 0 END AS mask_end
FROM heads
