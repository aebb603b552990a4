-- Central purchasing's orders awaiting delivery per supplier and brand.
select s_suppkey, p_brand, s_name, count(*) as qt_itens, count(*) - count(o_orderkey) as qt_sem_pedido,
       nullif(array_to_string(list_reverse_sort(list_distinct(list(o_orderkey))), '; '), '') as ds_pedidos
from lineitem i
join part on p_partkey = l_partkey
join supplier on s_suppkey = l_suppkey
left join orders on o_orderkey = l_orderkey
where o_orderstatus is distinct from 'F'
  and exists (from lineitem d
              where d.l_orderkey = i.l_orderkey and d.l_linenumber = i.l_linenumber
                and d.l_shipdate::date > date '1998-06-01')
group by all
