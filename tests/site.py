"""HTML test pages that mimic the job site's layout. All content is synthetic."""

from html import escape

RAIL_CLASSES = "core-rail mx-auto papabear:w-core-rail-width mamabear:max-w-[790px] babybear:max-w-[790px]"
SIGN_IN_PAGE = '<body><main id="main-content"><h1>Sign in to go on</h1><form><input name="user"></form></main></body>'


def card(
    link, job_title, company_name="Acme", location="Oulu", listing_date="2024-01-05"
):
    link, job_title, company_name, location, listing_date = (
        escape(value or "")
        for value in (link, job_title, company_name, location, listing_date)
    )
    return (
        f'<li><a href="{link}"><span>Open</span></a><img src="logo.png">'
        '<div class="base-search-card__info-top"><h3>Featured</h3></div>'
        f'<div class="wide base-search-card__info"><h3>\n {job_title}&nbsp;</h3>'
        f'<h4><a href="/c">{company_name}</a></h4>'
        f'<span>{location}</span><!-- <span>old</span> --><time datetime="{listing_date}">lately</time></div></li>'
    )


def results_page(*cards):
    return (
        "<head><script>var blank = \"<ul class='jobs-search__results-list'><li></li></ul>\";</script></head>"
        f'<body><ul><li>Menu</li></ul><ul class="jobs-search__results-list">{"".join(cards)}</ul></body>'
    )


def detail_page(description, applicants=None, facts=(), wrapper="<div>{}</div>"):
    applicants_html = (
        ""
        if applicants is None
        else f'<span class="note applicant-count">\n {applicants} </span>'
    )
    facts_html = "".join(
        f"<li><h3> {name} </h3><span>{value}</span></li>" for name, value in facts
    )
    return (
        f'<body><nav><ul><li>Home</li><li>Sign in</li></ul></nav><main id="main-content"><section class="{RAIL_CLASSES}">'
        f'<div>{applicants_html}<div><section class="description my-3 core-section-container extra"><div><div><section>'
        f'{wrapper.format(description)}<button>Show less</button></section></div><ul class="job-facts">{facts_html}</ul>'
        "</div></section></div></div></section></main><footer>Terms</footer></body>"
    )
