-- Per document, the words covered by a 50-word window that a document with a smaller id has, and a digest of the rest.
with texts as (
    select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words from documents
), windows as (
    select doc_id, unnest(range(1, len(words) - 48)) as place,
           unnest([array_to_string(words[i:i + 49], ' ') for i in range(1, len(words) - 48)]) as passage
    from texts
), removed as (
    select distinct doc_id, unnest(range(place, place + 50)) as place, true as is_removed
    from (from windows qualify doc_id > min(doc_id) over (partition by passage))
), totals as (
    select doc_id, count(is_removed) as n_removed,
           string_agg(word, ' ' order by place) filter (is_removed is null) as kept
    from (select doc_id, unnest(words) as word, unnest(range(1, len(words) + 1)) as place from texts)
    left join removed using (doc_id, place)
    group by doc_id
)
select doc_id, len(words) as n_words, coalesce(n_removed, 0) as n_removed, sha256(coalesce(kept, '')) as kept_sha256
from texts left join totals using (doc_id)
