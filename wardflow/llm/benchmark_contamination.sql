-- Per document, the words inside any occurrence of a benchmark window, and the items whose windows occur.
with texts as (
    select is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from (select false as is_item, doc_id as id, text from documents
          union all select true, item_id, text from benchmark)
), item_windows as (
    select id as item_id, least(len(words), 10) as width,
           unnest([array_to_string(words[i:i + 9], ' ') for i in range(1, greatest(len(words) - 8, 2))]) as passage
    from texts
    where is_item and len(words) > 0
), document_windows as (
    select id as doc_id, unnest(range(1, len(words) - width + 2)) as place,
           unnest([array_to_string(words[i:i + width - 1], ' ') for i in range(1, len(words) - width + 2)]) as passage
    from texts join (select distinct width from item_windows) on width <= len(words)
    where not is_item
), hits as (
    select doc_id, count(distinct word) as n_hit, count(distinct item_id) as n_items,
           string_agg(distinct item_id::varchar, ',' order by item_id::varchar) as items
    from (select doc_id, item_id, unnest(range(place, place + width)) as word
          from document_windows join item_windows using (passage))
    group by doc_id
)
select id as doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
       sha256(coalesce(items, '')) as items_sha256, hits.doc_id is not null as contaminated
from texts left join hits on id = hits.doc_id
where not is_item
